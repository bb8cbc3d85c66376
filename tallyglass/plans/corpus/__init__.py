"""Word statistics and sentiment analysis for a corpus of books and reviews."""
