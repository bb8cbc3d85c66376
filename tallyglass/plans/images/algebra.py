"""Row-wise array operations and distributed matrix operations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_size,
    col,
    expr,
    flatten,
    max_by,
    try_divide,
    when,
)

from tallyglass.functions import arrays
from tallyglass.operators import matrices
from tallyglass.operators.products import RowMatrix
from tallyglass.plans.images.digits import DIGIT_IMAGES, DIGITS, PIXELS, is_whole
from tallyglass.sources.tables import Table, spread
from tallyglass.workspace import checkpoint

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")


def _read_image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    images = DIGIT_IMAGES.read(spark, data_dir, "image_id", "pixels")
    return images.filter(is_whole()).select(
        "image_id", flatten("pixels").alias("vector")
    )


def array_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rank, element type and distinct shapes of the images and embeddings, for validation before use."""
    pixel_profile = matrices.array_profile(DIGIT_IMAGES.scan(spark, data_dir), "pixels")
    return pixel_profile.union(
        matrices.array_profile(EMBEDDINGS.scan(spark, data_dir), "embedding")
    )


def array_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's shape and, for valid 28x28 images, the sums, mean, maximum and non-zero indices."""
    images = spread(
        DIGIT_IMAGES.read(spark, data_dir, "image_id", "pixels"), "image_id"
    )
    shape_df = images.withColumns(
        {**arrays.matrix_shape("pixels"), "whole": when(is_whole(), col("pixels"))}
    )
    reduced_df = shape_df.withColumns(
        {
            "flat": flatten("whole"),
            "row_sums": arrays.row_sums("whole", "bigint"),
            "column_sums": arrays.column_sums("whole", "bigint"),
            "nonzero_indices": arrays.nonzero(flatten("whole")),
        }
    )
    total = arrays.total("row_sums", "bigint")
    n_nonzero = array_size("nonzero_indices")
    return reduced_df.select(
        "image_id",
        "height",
        "width",
        "n_elements",
        "row_sums",
        "column_sums",
        total.alias("total"),
        (total / PIXELS).alias("mean"),
        array_max("flat").alias("highest"),
        arrays.argmax("flat").alias("argmax"),
        "nonzero_indices",
        (n_nonzero == PIXELS).alias("all_nonzero"),
        (n_nonzero > 0).alias("any_nonzero"),
    )


def array_rearrange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each 64-element embedding into a matrix and a tensor, then transpose, slice, concatenate and stack."""
    reshaped_df = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id",
        arrays.reshape("embedding", (8, 8)).alias("matrix"),
        arrays.reshape("embedding", (4, 4, 4)).alias("tensor"),
    )
    return (
        reshaped_df.withColumn("transposed", arrays.transpose("matrix"))
        .withColumns(
            {
                "transposed_flat": flatten("transposed"),
                "first_row": arrays.take_element("matrix", 0),
                "second_column": arrays.take_column("matrix", 1),
                "inner_block": arrays.take_block(
                    "matrix", rows=(1, -1), columns=(1, -1)
                ),
            }
        )
        .withColumns(
            {
                "joined": arrays.concat_arrays("first_row", "second_column"),
                "stacked": arrays.stack_rows("first_row", "second_column"),
            }
        )
    )


def center_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center each valid image and compute its squared distance from the mean image."""
    vectors = _read_image_vectors(spark, data_dir)
    negated_mean = [-value for value in matrices.mean_vector(vectors, "vector", PIXELS)]
    centered_df = matrices.add_to_rows(
        spread(vectors, "image_id"), "vector", negated_mean, "centered"
    )
    return centered_df.select(
        "image_id",
        "centered",
        arrays.dot("centered", "centered").alias("squared_distance"),
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact product ``A.T @ B``, where the rows of A and B are the images' upper and lower halves."""
    half = PIXELS // 2
    upper = arrays.take_slice("vector", 0, half)
    lower = arrays.take_slice("vector", half)
    return matrices.transpose_product(
        _read_image_vectors(spark, data_dir), upper, lower, (half, half)
    )


def _compute_mean_images(images: DataFrame) -> RowMatrix:
    """Return a matrix with one column per digit: the mean of its valid training images, or zeros if it has none."""
    train_df = images.filter(
        expr(f"split_name = 'train' AND digit BETWEEN 0 AND {DIGITS - 1}") & is_whole()
    )
    # Append a constant 1 so that the same product also counts the images per digit.
    augmented = array_append(flatten("pixels"), 1)
    sums = matrices.transpose_product(
        train_df,
        augmented,
        arrays.one_hot("digit", DIGITS, "int"),
        (PIXELS + 1, DIGITS),
    )
    means = sums.withColumn(
        "entry", try_divide("entry", max_by("entry", "i").over(Window.partitionBy("j")))
    )
    return RowMatrix.from_entries(
        checkpoint(means.filter(f"i < {PIXELS} AND entry != 0")), PIXELS, DIGITS
    )


def two_table_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot-product similarity of each valid image to each digit's mean image, as a matrix product."""
    image_matrix = RowMatrix.of(
        _read_image_vectors(spark, data_dir), "image_id", "vector"
    )
    return image_matrix.times(
        _compute_mean_images(DIGIT_IMAGES.read(spark, data_dir))
    ).withColumnRenamed("i", "image_id")
