"""Small dense ReLU networks for classification and regression.

MLlib only offers a sigmoid classifier that takes one step per epoch. Here each replica runs mini-batch Adam
on its own shard of a *block* of rows, and Spark then averages the replicas' weights. Each block is therefore
one job with one task per replica, and only one set of weights per task is shuffled.

A shard that is too large for one task is split into bounded-size chunks (``legs``). Each chunk runs as its own task
and resumes from the previous chunk's optimiser state, so the number of chunks does not affect a replica's updates.

With more replicas, each takes fewer steps, and plain averaging would converge slowly. To compensate, each block
starts from the average plus a fraction of the previous block's update (block momentum; Chen and Huo, 2016).
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, get, size

from tallyglass.functions.columns import ColumnLike, as_column, array_literal
from tallyglass.functions.randomness import random_bits, random_integer
from tallyglass.models.preprocessing import Scaler
from tallyglass.models.stored import PersistableParameters
from tallyglass.operators.matrices import (
    as_matrix,
    as_vectors,
    collect_cell_totals,
    sum_over_partitions,
)
from tallyglass.operators.nulls import with_keys
from tallyglass.operators.ordered import OrderedGroups
from tallyglass.sources.versions import find_latest_version
from tallyglass.workspace import checkpoint

# Adam's moment decay rates and numerical stability constant (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_ENERGY_DECAY = 0.999
_EPSILON = 1e-7
_NUM_COUNTERS = 3
# Maximum bytes cached and read per task, and the per-row overhead excluding inputs.
_LEG_BYTES, _ROW_BYTES = 128 * 1024 * 1024, 150
# Align chunks with Spark's Arrow batch boundaries so that sums round exactly as they would in an unsplit shard.
_ARROW_BATCH_ROWS = 10_000

log = logging.getLogger(__name__)


def _layers(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Return views of the flat weights as one matrix per layer, with the bias in the last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(sizes)]
    parts = np.split(
        weights, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray, matmul=np.matmul
) -> list[np.ndarray]:
    """Run a forward pass and return the inputs, each hidden layer's activations, and the raw outputs."""
    activations = [inputs]
    for layer in layers:
        raw = matmul(activations[-1], layer[:-1]) + layer[-1]
        activations.append(raw if layer is layers[-1] else np.maximum(raw, 0))
    return activations


def _log_softmax(raw: np.ndarray) -> np.ndarray:
    shifted = raw - raw.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _loss(raw: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total loss and its gradient w.r.t. ``raw``: squared error for one output, otherwise cross-entropy."""
    if raw.shape[1] == 1:
        errors = raw - targets[:, None]
        return float((errors * errors).sum()), 2 * errors
    log_probs = _log_softmax(raw)
    target_indices = (np.arange(len(raw)), targets.astype(np.intp))
    gradient = np.exp(log_probs)
    gradient[target_indices] -= 1
    return float(-log_probs[target_indices].sum()), gradient


def _gradient(
    layers: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the flattened gradient of the total loss by backpropagation."""
    *activations, raw = _forward(layers, inputs)
    delta, gradients = _loss(raw, targets)[1], []
    for layer, activation in zip(reversed(layers), reversed(activations)):
        gradients += [delta.sum(axis=0), (activation.T @ delta).ravel()]
        if layer is not layers[0]:
            delta = delta @ layer[:-1].T * (activation > 0)
    return np.concatenate(gradients[::-1])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The model depends only on these and the data, not on settings or cluster size.

    Rows are hash-partitioned by key across ``replicas``, so use more replicas on a larger cluster. Unless set, the
    ``blocks`` per epoch and ``block_momentum`` are derived from the replica count: four replicas use one block and no
    momentum, and 64 use seven blocks and 0.75. The learning rate decays linearly over ``passes`` epochs.
    """

    passes: int = 5
    replicas: int = 4
    batch_size: int = 32
    learning_rate: float = 0.01
    seed: int = 42
    blocks: int | None = None
    block_momentum: float | None = None

    def __post_init__(self):
        if (
            min(self.passes, self.replicas, self.batch_size, self.blocks_per_pass) < 1
            or not 0 <= self.momentum < 1
        ):
            raise ValueError(
                "Passes, replicas, blocks and batch size must be positive, and the momentum below 1."
            )

    @property
    def blocks_per_pass(self) -> int:
        """The number of times the replicas' weights are averaged per epoch."""
        return (
            max(math.isqrt(self.replicas) - 1, 1)
            if self.blocks is None
            else self.blocks
        )

    @property
    def momentum(self) -> float:
        """The fraction of a block's update that is added to the next block's initial weights."""
        return (
            max(1 - 2 / math.sqrt(self.replicas), 0.0)
            if self.block_momentum is None
            else self.block_momentum
        )


class _Adam:
    """Adam optimiser for one replica's weights. Accumulates gradients and steps once per full mini-batch."""

    def __init__(
        self,
        sizes: Sequence[int],
        start: np.ndarray,
        batch_size: int,
        learning_rate: float,
    ):
        self.weights = start.copy()
        self._sizes = sizes
        self._batch_size = batch_size
        self._rate = learning_rate
        self._momentum, self._energy, self._pending = np.zeros(
            (3, len(start)), start.dtype
        )
        self._pending_rows = self._steps = 0

    def learn(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        layers = _layers(self._sizes, self.weights)
        while len(inputs):
            num_rows = min(self._batch_size - self._pending_rows, len(inputs))
            self._pending += _gradient(layers, inputs[:num_rows], targets[:num_rows])
            self._pending_rows += num_rows
            inputs = inputs[num_rows:]
            targets = targets[num_rows:]
            if self._pending_rows == self._batch_size:
                self.step()

    def step(self) -> None:
        if not self._pending_rows:
            return
        gradient = self._pending / self._batch_size
        self._pending[:], self._pending_rows, self._steps = 0, 0, self._steps + 1
        self._momentum += (1 - _MOMENTUM_DECAY) * (gradient - self._momentum)
        self._energy += (1 - _ENERGY_DECAY) * (gradient * gradient - self._energy)
        bias_correction = (1 - _ENERGY_DECAY**self._steps) ** 0.5 / (
            1 - _MOMENTUM_DECAY**self._steps
        )
        self.weights -= (
            self._rate
            * bias_correction
            * self._momentum
            / (np.sqrt(self._energy) + _EPSILON)
        )


# A replica's optimiser and its counters: row count, total loss and correct predictions.
_Replica = tuple[_Adam, np.ndarray]


@dataclass(frozen=True)
class _TrainingState(PersistableParameters):
    """Training checkpoint after ``sweeps`` scans of the data: averaged weights, last update and metric history.

    ``origin`` fingerprints the data, network and training config. Only a run with the same fingerprint may resume.
    """

    origin: str
    sweeps: int
    weights: list[float]
    move: list[float]
    history: list[dict]


@dataclass(frozen=True)
class _Trainer:
    """Advances training from one ``_TrainingState`` to the next."""

    sizes: list[int]
    input_scale: float
    training: TrainingConfig
    legs: int = field(default=1, repr=False)

    def start(self, train_df: DataFrame, progress_dir: str | None) -> _TrainingState:
        """Return the saved checkpoint if it matches this run, otherwise the initial state."""
        fingerprint, spark = "", train_df.sparkSession
        if progress_dir:
            fingerprint = f"{self} on {train_df.selectExpr('count(*) AS n', 'bit_xor(xxhash64(*)) AS checksum').first()}"
            if (
                find_latest_version(spark, progress_dir)
                and (saved := _TrainingState.load(spark, progress_dir)).origin
                == fingerprint
            ):
                log.info(
                    "Going on after the stored pass %d",
                    min(saved.sweeps, self.training.passes),
                )
                return saved
        weights = _initialize_weights(self.sizes, self.training.seed).tolist()
        return _TrainingState(fingerprint, 0, weights, [0.0] * len(weights), [])

    def sweep(self, train_df: DataFrame, state: _TrainingState) -> _TrainingState:
        """Evaluate the previous epoch and train the next one, if any, in a single scan."""
        learning_rate = self.training.learning_rate * (
            1 - state.sweeps / self.training.passes
        )
        eval_weights, update = np.array([state.weights, state.move], np.float32)
        weights = eval_weights
        counters = np.zeros(_NUM_COUNTERS)
        for block in range(self.training.blocks_per_pass if learning_rate else 1):
            rows = train_df.filter(col("block") == block) if learning_rate else train_df
            sums = self._run_block(
                rows,
                block,
                eval_weights,
                weights + self.training.momentum * update,
                learning_rate,
            )
            if sums[0]:
                avg_weights = (sums[_NUM_COUNTERS:] / sums[0]).astype(np.float32)
                weights, update, counters = (
                    avg_weights,
                    avg_weights - weights,
                    counters + sums[:_NUM_COUNTERS],
                )
        (count, loss, correct), history = counters.tolist(), list(state.history)
        if state.sweeps and count:
            history.append(
                {
                    "epoch": state.sweeps,
                    "n": int(count),
                    "loss": loss / count,
                    "accuracy": correct / count,
                }
            )
        return _TrainingState(
            state.origin, state.sweeps + 1, weights.tolist(), update.tolist(), history
        )

    def _run_block(
        self,
        rows: DataFrame,
        block: int,
        eval_weights: np.ndarray,
        start: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Train the replicas on one block from ``start``. Return the row count, total loss and number of correct
        predictions under ``eval_weights``, followed by the sum of the replicas' weights, weighted by row count.
        """

        def init_replica() -> _Replica:
            return _Adam(
                self.sizes, start, self.training.batch_size, learning_rate
            ), np.zeros(_NUM_COUNTERS)

        def train_replica(
            replica: _Replica, batches: Iterator[pa.RecordBatch]
        ) -> _Replica:
            eval_layers, (optimizer, counters) = (
                _layers(self.sizes, eval_weights),
                replica,
            )
            for batch in batches:
                inputs = as_matrix(batch["inputs"], self.sizes[0]) * self.input_scale
                raw = _forward(eval_layers, inputs)[-1].astype(np.float64)
                targets = batch["target"].to_numpy()
                counters += (
                    len(inputs),
                    _loss(raw, targets)[0],
                    (raw.argmax(axis=1) == targets).sum(),
                )
                if learning_rate:
                    optimizer.learn(inputs, targets)
            return optimizer, counters

        def finalize_replica(replica: _Replica) -> np.ndarray:
            optimizer, counters = replica
            optimizer.step()
            return np.concatenate(
                [counters, counters[0] * optimizer.weights.astype(np.float64)]
            )

        rows = rows.select("inputs", "target")
        if self.legs == 1 or not learning_rate:
            sums = sum_over_partitions(
                rows,
                lambda batches: finalize_replica(
                    train_replica(init_replica(), batches)
                ),
            )
            return collect_cell_totals(sums, _NUM_COUNTERS + len(start))
        replicas = [init_replica() for _ in range(self.training.replicas)]
        for chunk_id in range(self.legs):
            replicas = _train_replicas(
                rows,
                (chunk_id * self.training.blocks_per_pass + block) * len(replicas),
                replicas,
                train_replica,
            )
        return sum(map(finalize_replica, replicas))


def _train_replicas(
    rows: DataFrame, first: int, replicas: list[_Replica], train_fn: Callable
) -> list[_Replica]:
    """Train replica ``i`` on partition ``first + i``. No other partitions are read."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica_id = TaskContext.get().partitionId() - first
        state = cloudpickle.dumps(train_fn(replicas[replica_id], batches))
        yield pa.record_batch({"number": [replica_id], "state": [state]})

    state_rdd = rows.mapInArrow(run_task, "number bigint, state binary").rdd
    states = state_rdd.context.runJob(
        state_rdd, list, list(range(first, first + len(replicas)))
    )
    updated = {replica_id: cloudpickle.loads(state) for replica_id, state in states}
    return [
        updated.get(replica_id, replica) for replica_id, replica in enumerate(replicas)
    ]


def _partition_training_data(
    rows: DataFrame, width: int, training: TrainingConfig
) -> tuple[DataFrame, int]:
    """Partition by replica, or by chunk, block and replica for large shards. Return the rows and the chunk count."""
    max_rows = max(
        _LEG_BYTES // (4 * width + _ROW_BYTES) // training.blocks_per_pass, 1
    )
    chunk_size = max_rows - max_rows % _ARROW_BATCH_ROWS or max_rows
    shard_id = expr(
        f"int(block * {training.replicas} + pmod(hash(`order`), {training.replicas}))"
    )
    keys = OrderedGroups(
        rows.select(shard_id.alias("share"), "order"),
        ["order"],
        by=["share"],
        store=checkpoint,
    )
    boundaries = [[] for _ in range(training.blocks_per_pass * training.replicas)]
    if keys.row_count > chunk_size:
        for chunk_start in (
            keys.with_position("place")
            .filter(f"place > 0 AND place % {chunk_size} = 0")
            .collect()
        ):
            boundaries[chunk_start["share"]].append(chunk_start["order"])
    if not any(boundaries):
        return rows.repartition(training.replicas, "order"), 1
    shard_boundaries = get(array_literal(boundaries, "array<bigint>"), shard_id)
    num_chunks = max(map(len, boundaries)) + 1
    chunk_id = size(
        F.filter(shard_boundaries, lambda boundary: boundary <= col("order"))
    )
    assigned_df = rows.withColumn("partition", chunk_id * len(boundaries) + shard_id)
    return (
        assigned_df.repartitionById(num_chunks * len(boundaries), "partition").drop(
            "partition"
        ),
        num_chunks,
    )


def _initialize_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for fan_in, fan_out in pairwise(sizes):
        glorot_limit = (6 / (fan_in + fan_out)) ** 0.5
        parts += [
            rng.uniform(-glorot_limit, glorot_limit, fan_in * fan_out),
            np.full(fan_out, 0.1),
        ]
    return np.concatenate(parts).astype(np.float32)


@dataclass(frozen=True)
class Network(PersistableParameters):
    """A trained network: layer ``sizes`` from input to output, flat weights, and one ``history`` record per epoch.

    A single output is linear and trained with squared error. Multiple outputs form a softmax over zero-based
    class labels and are trained with cross-entropy. Inputs are multiplied by ``input_scale`` first.
    """

    sizes: list[int]
    weights: list[float]
    history: list[dict]
    input_scale: float = 1.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        inputs: ColumnLike,
        target: ColumnLike,
        sizes: Sequence[int],
        training: TrainingConfig = TrainingConfig(),
        input_scale: float = 1.0,
        progress_dir: str | None = None,
    ) -> "Network":
        """Train on all rows. The unique ``key`` determines their random order, so training is reproducible.

        Each history record holds the mean ``loss`` and ``accuracy`` over all ``n`` rows at the end of an epoch.
        If ``progress_dir`` is set, a checkpoint is saved there after each epoch. An interrupted run resumes from
        its last checkpoint and produces the same model, provided the data and all other arguments are unchanged.
        """
        sort_key = random_bits(key, training.seed, "training")
        block = random_integer(
            key, 0, training.blocks_per_pass, training.seed, "blocks"
        )
        columns = [
            block,
            sort_key,
            as_column(inputs).cast("array<float>"),
            as_column(target).cast("float"),
        ]
        partitioned_df, num_chunks = _partition_training_data(
            df.select(columns).toDF("block", "order", "inputs", "target"),
            sizes[0],
            training,
        )
        trainer = _Trainer(list(sizes), input_scale, training, num_chunks)
        train_df = partitioned_df.sortWithinPartitions("block", "order").persist()
        try:
            state = trainer.start(train_df, progress_dir)
            while state.sweeps <= training.passes:
                state = trainer.sweep(train_df, state)
                if progress_dir:
                    state.save(df.sparkSession, progress_dir)
        finally:
            train_df.unpersist()
        return cls(list(sizes), state.weights, state.history, input_scale)

    def outputs(self, inputs: ColumnLike) -> Column:
        """Return an array column with each input vector's class probabilities or single regression prediction."""
        width = self.sizes[0]
        scale = self.input_scale
        layers = _layers(self.sizes, np.array(self.weights))

        def multiply_rowwise(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            # Blocked matrix multiplication rounds a row differently depending on its position in the batch.
            return np.einsum("ij,kj->ik", rows, np.ascontiguousarray(matrix.T))

        @arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            raw = _forward(
                layers,
                as_matrix(vectors, width).astype(np.float64) * scale,
                multiply_rowwise,
            )[-1]
            return as_vectors(raw if raw.shape[1] == 1 else np.exp(_log_softmax(raw)))

        return predict(as_column(inputs))


@dataclass(frozen=True)
class NetworkRegressor(PersistableParameters):
    """A network trained on standardised columns, stored with its scaler to predict in the original units."""

    features: list[str]
    target: str
    scaler: Scaler
    network: Network

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        features: Sequence[str],
        target: str,
        hidden_sizes: Sequence[int],
        training: TrainingConfig = TrainingConfig(),
        progress_dir: str | None = None,
    ) -> "NetworkRegressor":
        """Fit the scaler and the network on the rows that have a target; see ``Network.fit``."""
        labeled_df = with_keys(df, [target])
        # Round the scaler so that a run resumed from a checkpoint gets exactly the same inputs.
        scaler = Scaler.fit(labeled_df, [*features, target]).rounded()
        inputs = array(*scaler.standardize_all(features))
        sizes = [len(features), *hidden_sizes, 1]
        network = Network.fit(
            labeled_df,
            key,
            inputs,
            scaler.standardize(target),
            sizes,
            training,
            progress_dir=progress_dir,
        )
        return cls(list(features), target, scaler, network)

    def transform(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a prediction column. Missing features are imputed with their training mean."""
        inputs = array(*self.scaler.standardize_all(self.features))
        return df.withColumn(
            name, self.scaler.restore(self.target, self.network.outputs(inputs)[0])
        )
