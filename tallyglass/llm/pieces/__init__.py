"""SentencePiece ``vocabulary`` and ``lattice``, perturbed A* ``search``, and ``encoding`` and decoding on Spark."""
