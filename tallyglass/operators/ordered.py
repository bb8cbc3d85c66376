"""Row numbers, running totals and lead/lag values over ordered groups of any size.

A Spark window processes an entire group in one task, or the entire table if there are no groups. This module
instead partitions the rows into key ranges of roughly equal size and evaluates the window within each range.
Only groups that span a range boundary need data from other tasks, and each range has at most two such group
segments, identified by ``PIECE``. Their sums are collected in one small aggregation and inlined into the plan
as literals. For lead/lag, adjacent ranges overlap slightly.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyglass import settings
from tallyglass.functions.columns import (
    ColumnLike,
    as_column,
    array_literal,
    names_where,
)
from tallyglass.functions.missing import nan_to_null
from tallyglass.operators.ranges import (
    BORROWED,
    PIECE,
    RANGE,
    KeyRanges,
    to_lossless_json,
    parse_json_literals,
    choose_range_count,
    sort_key,
)
from tallyglass.workspace import Store, materialize_with_metrics

_ROWS = "_rows"
_HELPER_COLUMNS = (RANGE, PIECE, BORROWED)


def _build_window(
    partition_by: Sequence[ColumnLike], order_by: Sequence[Column]
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*map(asc_nulls_last, order_by))


class OrderedGroups:
    """Window operations over ``df``, grouped on ``by`` and sorted in ascending ``order_by`` order.

    ``order_by`` must be unique within each group. Nulls sort last and form their own group; negate
    a numeric column for descending order. With ``across_groups`` the groups are sorted too, so that
    rows can also be numbered globally.

    The keys of ``df`` are scanned up to three times before a single shuffle. For an expensive input,
    pass a ``store`` such as ``workspace.checkpoint`` to materialize it once as ``table``.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnLike],
        by: Sequence[ColumnLike] = (),
        across_groups: bool = False,
        store: Store | None = None,
    ):
        self._groups = [nan_to_null(df, column) for column in by]
        self._order = [nan_to_null(df, column) for column in order_by]
        self._is_one_sequence = across_groups or not by
        self.table, metrics = (
            materialize_with_metrics(df, store, rows=expr("count(*)"))
            if store
            else (df, {})
        )
        self.row_count, should_split = self._measure(metrics.get("rows"))
        self._ranges = KeyRanges()
        if should_split:
            self._ranges = KeyRanges.sample(
                self.table, self._groups, self._order, self.row_count
            )
        self._rows = self._ranges.label(self.table)

    def with_position(
        self,
        name: str,
        start: int = 0,
        overall_name: str | None = None,
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Add consecutive row numbers within each group, and global row numbers if ``overall_name`` is given.

        Pass ``onto`` to number another DataFrame with the same rows, such as one with extra joined columns,
        without having to compute it during the key scans.
        """
        range_sizes = self._range_sums({_ROWS: lit(1)})
        partitioned_df = self._ranges.distribute(
            self._rows if onto is None else self._ranges.label(onto)
        )
        if overall_name:
            partitioned_df = partitioned_df.withColumn(
                overall_name, self._overall_position(range_sizes) + start
            )
        offset, _ = self._carried(range_sizes, _ROWS, "bigint")
        local_row_number = row_number().over(
            _build_window([RANGE, *self._groups], self._order)
        )
        return partitioned_df.withColumn(
            name, offset + local_row_number + (start - 1)
        ).drop(*_HELPER_COLUMNS)

    def slices(
        self, spans: Mapping[str, tuple[int, int]], name: str, position_name: str
    ) -> DataFrame:
        """Return the rows in each named ``(start, stop)`` span. Ranges outside the spans are pruned before the shuffle."""
        range_sizes = self._range_sums({_ROWS: lit(1)})
        range_starts = self._range_starts(range_sizes)
        overlapping_ranges = [
            range_id
            for range_id, (range_start, range_end) in enumerate(
                zip(range_starts, [*range_starts[1:], self.row_count])
            )
            if any(
                start < range_end and range_start < stop
                for start, stop in spans.values()
            )
        ]
        partitioned_df = self._ranges.distribute(
            self._rows.filter(col(RANGE).isin(overlapping_ranges))
        )
        numbered_df = partitioned_df.withColumn(
            position_name, self._overall_position(range_sizes)
        )
        span_conditions = {
            label: as_column(position_name).between(start, stop - 1)
            for label, (start, stop) in spans.items()
        }
        return numbered_df.withColumn(name, explode(names_where(span_conditions))).drop(
            *_HELPER_COLUMNS
        )

    def with_windows(
        self,
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        neighbours: Mapping[str, tuple[Column, int]] | None = None,
    ) -> DataFrame:
        """Add window columns in a single shuffle. Each mapping is keyed by output column name.

        ``running`` gives cumulative sums including the current row, and ``totals`` gives group totals; nulls count
        as 0. ``neighbours`` takes a value and a small row offset: positive for lead, negative for lag.
        """
        running, neighbours = running or {}, neighbours or {}
        measures = {**running, **(totals or {})}
        schema = self.table.select(
            *[measure.alias(name) for name, measure in measures.items()]
        ).schema
        sum_types = {
            field.name: (
                "bigint" if isinstance(field.dataType, IntegralType) else "double"
            )
            for field in schema
        }
        measures = {
            name: coalesce(measure, lit(0)).cast(sum_types[name])
            for name, measure in measures.items()
        }
        range_sums = self._range_sums(measures)

        window = _build_window([RANGE, *self._groups], self._order)
        is_in_range = expr(f"NOT {BORROWED}")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            name: lead(value, offset).over(window)
            for name, (value, offset) in neighbours.items()
        }
        for name, measure in measures.items():
            (prefix_sum, total), local_sum = self._carried(
                range_sums, name, sum_types[name]
            ), F.sum(when(is_in_range, measure))
            columns[name] = (
                prefix_sum + local_sum.over(running_window)
                if name in running
                else coalesce(total, local_sum.over(full_window))
            )
        overlap = max((abs(offset) for _, offset in neighbours.values()), default=0)
        partitioned_df = self._ranges.distribute(
            self._ranges.label(self.table, overlap) if overlap else self._rows
        )
        return (
            partitioned_df.withColumns(columns)
            .filter(is_in_range)
            .drop(*_HELPER_COLUMNS)
        )

    def with_latest(self, name: str, value: Column) -> DataFrame:
        """Add a column that forward-fills the last non-null ``value`` within each group, in a single shuffle.

        On the union of two tables this is an as-of join. Keep values small, as two per range are inlined into the plan.
        """
        running_window = _build_window([RANGE, *self._groups], self._order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest = last(value, ignorenulls=True).over(running_window)
        if self._ranges.count > 1:
            latest = coalesce(latest, self._handed_on(value))
        return (
            self._ranges.distribute(self._rows)
            .withColumn(name, latest)
            .drop(*_HELPER_COLUMNS)
        )

    def _measure(self, row_count: int | None) -> tuple[int, bool]:
        """Return the row count and whether to range-partition, which only helps for a global order or a skewed group."""
        if self._is_one_sequence:
            return self.table.count() if row_count is None else row_count, True
        spark = self.table.sparkSession
        limit = settings.group_row_limit(spark)
        if row_count is not None and row_count <= limit:
            return row_count, False
        sizes_df = self.table.groupBy(*self._groups).agg(expr(f"count(*) AS {_ROWS}"))
        row_count, max_group_size = sizes_df.selectExpr(
            f"ifnull(sum({_ROWS}), 0)", f"ifnull(max({_ROWS}), 0)"
        ).first()
        return row_count, max_group_size > max(
            limit, row_count / choose_range_count(spark, row_count) / 2
        )

    def _range_sums(self, measures: Mapping[str, Column]) -> list[Row]:
        """Collect the sum of each measure per range and segment, giving at most three rows per range."""
        if self._ranges.count == 1 or not measures:
            return []
        sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
        return self._rows.groupBy(RANGE, PIECE).agg(*sum_exprs).collect()

    def _carried(
        self, range_sums: list[Row], name: str, sum_type: str
    ) -> tuple[Column, Column]:
        """Return the sum of a row's group over preceding ranges, and its total if the group spans a range boundary."""
        if not range_sums:
            return expr(f"{sum_type}(0)"), expr(f"{sum_type}(NULL)")
        segment_sums = sorted(
            (row[PIECE], row[name]) for row in range_sums if row[PIECE] is not None
        )
        prefix_sums = [0] * 2 * self._ranges.count
        totals = [0] * 2 * self._ranges.count
        group_sums = Counter()
        for segment, subtotal in segment_sums:
            prefix_sums[segment] = group_sums[self._ranges.group_of(segment)]
            group_sums[self._ranges.group_of(segment)] += subtotal
        for segment, _ in segment_sums:
            totals[segment] = group_sums[self._ranges.group_of(segment)]
        prefix_sum = coalesce(get(array_literal(prefix_sums, sum_type), PIECE), lit(0))
        return prefix_sum, get(array_literal(totals, sum_type), PIECE)

    def _handed_on(self, value: Column) -> Column:
        """Return the last non-null value of a row's group in the preceding ranges."""
        value_struct = struct(value.alias("value"))
        non_null_df = self._rows.filter(isnotnull(PIECE) & value.isNotNull())
        last_by_segment = dict(
            non_null_df.groupBy(PIECE)
            .agg(to_lossless_json(max_by(value_struct, sort_key(self._order))))
            .collect()
        )
        preceding_values, last_by_group = ["null"], {}
        for segment in range(1, 2 * self._ranges.count - 1):
            group = self._ranges.group_of(segment)
            preceding_values.append(last_by_group.get(group, "null"))
            last_by_group[group] = last_by_segment.get(
                segment, preceding_values[segment]
            )
        return get(
            parse_json_literals(
                preceding_values, non_null_df.select(value_struct).schema[0].dataType
            ),
            PIECE,
        )["value"]

    def _range_starts(self, range_sizes: list[Row]) -> list[int]:
        """Return the global position of the first row in each range."""
        if not self._is_one_sequence:
            raise ValueError(
                "Positions through the whole table need across_groups=True."
            )
        row_counts = [0] * self._ranges.count
        for row in range_sizes:
            row_counts[row[RANGE]] += row[_ROWS]
        return list(accumulate(row_counts[:-1], initial=0))

    def _overall_position(self, range_sizes: list[Row]) -> Column:
        range_start = get(
            array_literal(self._range_starts(range_sizes), "bigint"), RANGE
        )
        return (
            range_start
            + row_number().over(_build_window([RANGE], self._groups + self._order))
            - 1
        )
