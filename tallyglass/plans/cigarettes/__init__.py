"""Analyses of laboratory measurements of tar, nicotine and carbon monoxide in three cigarette types."""
