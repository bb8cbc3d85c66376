"""Split a corpus into stratified shards that preserve its data mixture, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyglass import settings
from tallyglass.functions.columns import as_column
from tallyglass.functions.randomness import random_bits
from tallyglass.llm.corpus import broadcast_or_salted_join, deduplicate_documents
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.sources.versions import new_version
from tallyglass.workspace import materialize, scratch


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive ``slot`` within it by proportional interleaving.

    Each stratum is randomly ordered using the seed, and row ``i`` of ``n`` gets the fractional rank
    ``(i - 1/2) / n``. Sorting by this rank spreads every stratum evenly, so each shard, and each contiguous range of
    slots in it, matches the corpus mixture to within a few rows. The sorted rows are then split into shards whose
    sizes differ by at most one. Ties are broken by ascending stratum. Both rankings are range-partitioned, so there
    is no limit on stratum size.

    Null is a separate stratum, and the text is not used. If there are fewer rows than shards, some shards are empty.
    IDs are deduplicated by ``deduplicate_documents``, and an empty corpus returns no rows. Existing ``shard`` and
    ``slot`` columns are replaced, and all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = deduplicate_documents(docs)
    with scratch(docs.sparkSession) as persist_result:
        keys = docs.select("doc_id", as_column(stratum_col).alias("stratum"))
        shuffled = OrderedGroups(
            keys,
            [random_bits(["doc_id"], seed, "shard"), "doc_id"],
            ["stratum"],
            across_groups=True,
        )
        ranked = shuffled.with_windows(
            running={"rank": lit(1)}, totals={"rows": lit(1)}
        )
        fractional_ranks = ranked.selectExpr(
            "doc_id", "stratum", "(rank - 0.5D) / rows AS fraction"
        )
        interleaved = OrderedGroups(
            fractional_ranks, ["fraction", "stratum", "doc_id"], store=materialize
        )
        total_rows = max(interleaved.row_count, 1)
        sharded = interleaved.with_position("position").selectExpr(
            "*", f"int(position * {num_shards} div {total_rows}) AS shard"
        )
        assignments = persist_result(
            sharded.selectExpr(
                "doc_id",
                "shard",
                f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards} AS slot",
            )
        )
    base_docs = docs.drop("shard", "slot")
    return broadcast_or_salted_join(base_docs, assignments, how="inner").select(
        *map(as_column, base_docs.columns), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard to a ``shard=N`` Parquet partition, with rows in slot order when files are read by name.

    A large shard is written by multiple tasks. Read the output with ``versions.read_published``.
    """
    repartitioned = sharded.repartitionByRange(
        settings.shuffle_partitions(sharded.sparkSession), "shard", "slot"
    )
    with new_version(sharded.sparkSession, output_dir) as path:
        repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
