"""Table definitions for a training data directory, and settings shared by the predefined jobs."""

import os

from tallyglass.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

SEED = 42
SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
