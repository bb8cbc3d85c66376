"""Phrase extraction: ``mining`` finds all frequent phrases in a corpus, and ``collocations`` ranks them."""
