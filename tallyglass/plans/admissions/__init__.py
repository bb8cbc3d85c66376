"""Analyses of university candidates' school marks, entrance exam scores and admission outcomes."""
