"""The embedding network: pair scoring, whole-catalog top-K and the BCE loss.

A model is two embedding tables kept as DataFrames ``(idx, vec)`` plus dense
layers small enough to live on the driver.  Scoring joins pairs to their
embeddings and runs the dense layers in Arrow batches.

Whole-catalog top-K never materialises user x item rows.  Users and items are
dealt into blocks of bounded size and every user block meets every item block in
a task of its own, which emits only K rows per user; the best K of those are the
answer.  Vectors go from table to task and never through the driver.
"""

from __future__ import annotations

import itertools
import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.neural import ACTIVATIONS, activate, dense_forward, sigmoid, top_k_rows
from cartwise.session import freeze, ship_package

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
#: Values of a layer computed at a time, few enough to stay in the processor's cache.
LAYER_VALUES = 65_536
#: Logits that a task holds at a time.
HELD_LOGITS = 2_000_000
#: Multiplications of one scoring task; those of a pair count as this many at least.
TASK_WORK = 200_000_000_000
LEAST_WORK = 256


@dataclass
class DenseLayer:
    weight: np.ndarray            # (out, in)
    bias: np.ndarray              # (out,)
    bn_gamma: np.ndarray | None = None
    bn_beta: np.ndarray | None = None
    bn_mean: np.ndarray | None = None
    bn_var: np.ndarray | None = None
    bn_eps: float = 1e-5

    @property
    def has_bn(self) -> bool:
        return self.bn_gamma is not None

    def folded(self) -> tuple[np.ndarray, np.ndarray]:
        """(W, b) with inference-time BatchNorm folded in."""
        w = np.asarray(self.weight, dtype=np.float64)
        b = np.asarray(self.bias, dtype=np.float64)
        if not self.has_bn:
            return w, b
        scale = np.asarray(self.bn_gamma) / np.sqrt(np.asarray(self.bn_var) + self.bn_eps)
        return w * scale[:, None], (b - np.asarray(self.bn_mean)) * scale + np.asarray(self.bn_beta)


@dataclass
class NetworkModel:
    """Embeddings as DataFrames (idx bigint, vec array<double>) plus dense layers."""

    user_emb: DataFrame
    item_emb: DataFrame
    layers: list[DenseLayer]
    out_weight: np.ndarray
    out_bias: float
    activation: str = "relu"
    dropout: float = 0.0
    dim: int = 64
    n_users: int = 0
    n_items: int = 0
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"activation must be one of {ACTIVATIONS}")

    @property
    def batchnorm(self) -> bool:
        return any(layer.has_bn for layer in self.layers)

    def folded_layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [layer.folded() for layer in self.layers]

    @property
    def n_parameters(self) -> int:
        """Trainable weights: embeddings, layers, BatchNorm scales and shifts, output."""
        dense = sum(np.size(a) for layer in self.layers
                    for a in (layer.weight, layer.bias, *([layer.bn_gamma, layer.bn_beta] if layer.has_bn else [])))
        return (self.n_users + self.n_items) * self.dim + dense + np.size(self.out_weight) + 1

    def architecture(self) -> dict:
        return {
            "embedding_dim": self.dim,
            "hidden": [int(layer.weight.shape[0]) for layer in self.layers],
            "activation": self.activation,
            "batchnorm": self.batchnorm,
            "dropout": self.dropout,
            "n_users": self.n_users,
            "n_items": self.n_items,
            "seed": self.seed,
            **self.extra,
        }


def standin_network(user_vocab: DataFrame, item_vocab: DataFrame, activation: str = "relu"
                    ) -> NetworkModel:
    """A fixed two-dimensional network for reproducible scoring.

    Embeddings are (cos idx, sin idx) with the index read as radians; one hidden
    layer of two units adds the cosines and the sines; the output sums the two
    units and subtracts 1.  With ReLU the logit is
    ``relu(cos u + cos i) + relu(sin u + sin i) - 1``.
    """
    def emb(vocab: DataFrame) -> DataFrame:
        idx = F.col("idx").cast("double")
        return vocab.select(F.col("idx").cast("bigint").alias("idx"),
                            F.array(F.cos(idx), F.sin(idx)).alias("vec"))

    layer = DenseLayer(weight=np.array([[1.0, 0.0, 1.0, 0.0], [0.0, 1.0, 0.0, 1.0]]),
                       bias=np.zeros(2))
    return NetworkModel(user_emb=emb(user_vocab), item_emb=emb(item_vocab), layers=[layer],
                        out_weight=np.array([1.0, 1.0]), out_bias=-1.0, activation=activation,
                        dropout=0.0, dim=2, n_users=user_vocab.count(), n_items=item_vocab.count())


def vector_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A column of vectors as a matrix, taken from the values of all rows at once."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def score_pairs(model: NetworkModel, pairs: DataFrame) -> DataFrame:
    """Add ``logit`` to (user_idx, item_idx, ...) rows.

    Pairs without an embedding on either side drop (inner joins).
    """
    ship_package(pairs.sparkSession)
    layers = model.folded_layers()
    out_w, out_b, act, dim = model.out_weight, model.out_bias, model.activation, model.dim
    users = model.user_emb.select(F.col("idx").alias("user_idx"), F.col("vec").alias("_u"))
    items = model.item_emb.select(F.col("idx").alias("item_idx"), F.col("vec").alias("_i"))
    if model.n_items * model.dim * 8 <= BROADCAST_LIMIT_BYTES:
        items = F.broadcast(items)
    joined = pairs.join(users, "user_idx").join(items, "item_idx")
    keep = [c for c in pairs.columns]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in joined.select(*keep).schema.fields) + ", logit double"

    def kernel(batches):
        for batch in batches:
            x = np.concatenate([vector_matrix(batch["_u"], dim), vector_matrix(batch["_i"], dim)], axis=1)
            logits = pa.array(dense_forward(x, layers, out_w, out_b, act), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], logits], [*keep, "logit"])

    return joined.select(*keep, "_u", "_i").mapInArrow(kernel, schema)


def _block_kernel(model: NetworkModel, k: int, rank_by: str):
    """Score a block of users against a block of items; k rows per user."""
    (w1, b1), *rest = model.folded_layers()
    dim, act, out_w, out_b = model.dim, model.activation, model.out_weight, model.out_bias

    def kernel(users: pa.Table, items: pa.Table) -> pa.Table:
        user_idx, item_idx = (t["idx"].to_numpy() for t in (users, items))
        by_idx = np.argsort(item_idx)
        item_idx = item_idx[by_idx]
        item_part = vector_matrix(items["vec"], dim)[by_idx] @ w1[:, dim:].T if len(items) else np.empty((0, len(b1)))
        user_part = vector_matrix(users["vec"], dim) @ w1[:, :dim].T + b1 if len(users) else np.empty((0, len(b1)))
        n_items, widest = len(item_idx), max(len(b) for b in (b1, *[b for _, b in rest]))
        held = max(1, HELD_LOGITS // max(1, n_items))
        found = [np.empty((4, 0))]
        for at in range(0, len(user_part) if n_items else 0, held):
            part = user_part[at:at + held]
            logits = np.empty((len(part), n_items))
            few = max(1, LAYER_VALUES // (widest * n_items))
            step = max(1, LAYER_VALUES // (widest * few))
            for u, i in itertools.product(range(0, len(part), few), range(0, n_items, step)):
                h = part[u:u + few, None, :] + item_part[None, i:i + step, :]
                shape, h = h.shape[:2], activate(h.reshape(-1, len(b1)), act)
                for w, b in rest:
                    h = h @ w.T
                    h += b
                    h = activate(h, act)
                logits[u:u + few, i:i + step] = (h @ out_w + out_b).reshape(shape)
            best, _ = top_k_rows(sigmoid(logits) if rank_by == "probability" else logits, k)
            owner = np.repeat(np.arange(len(part)), best.shape[1])
            found.append(np.stack([at + owner, np.tile(np.arange(1, best.shape[1] + 1), len(part)), best.ravel(),
                                   logits[owner, best.ravel()]]))
        user, rank, item, logit = np.concatenate(found, axis=1)
        return pa.table({"user_idx": user_idx[user.astype(np.int64)], "rank": rank.astype(np.int32),
                         "item_idx": item_idx[item.astype(np.int64)], "logit": logit, "score": sigmoid(logit)})

    return kernel


def block_shape(model: NetworkModel) -> tuple[int, int]:
    """Users and items of one scoring task: fewer, the more a pair costs to score.

    Every block of items adds up to K rows per user to what is shuffled, so a task has
    four times as many items as users.
    """
    work = LEAST_WORK + sum(layer.weight.size for layer in model.layers[1:])
    side = math.sqrt(TASK_WORK / work)
    return max(1, int(side / 2)), max(1, int(side * 2))


def catalog_top_k(model: NetworkModel, users: DataFrame, k: int = 10, rank_by: str = "logit",
                  block_rows: int | None = None) -> DataFrame:
    """(user_idx, rank, item_idx, logit, score): each user's k best items over the whole catalog.

    ``score`` is ``sigmoid(logit)``.  Ties go to the smaller item index;
    ``rank_by='probability'`` ranks by ``score``, which can only merge near-equal
    logits.  ``block_rows`` sets the users and items of one task.
    """
    ship_package(users.sparkSession)
    wanted = freeze(users.select(F.col("user_idx").alias("idx")).distinct().join(
        model.user_emb.select("idx", "vec"), "idx"), "scored_users")
    block_users, block_items = (block_rows, block_rows) if block_rows else block_shape(model)
    user_blocks = max(1, -(-wanted.count() // block_users))
    item_blocks = max(1, -(-model.n_items // block_items))

    def dealt(vectors: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        others = F.expr(f"explode(sequence(0L, {other_blocks - 1}L))")
        return vectors.select(F.pmod(F.xxhash64("idx"), F.lit(own_blocks)).alias(own), "idx", "vec",
                              others.alias(other))

    pair = ["users", "items"]
    top = (dealt(wanted, "users", user_blocks, "items", item_blocks).groupBy(*pair)
           .cogroup(dealt(model.item_emb, "items", item_blocks, "users", user_blocks).groupBy(*pair))
           .applyInArrow(_block_kernel(model, k, rank_by),
                         "user_idx bigint, rank int, item_idx bigint, logit double, score double"))
    if item_blocks == 1:
        return top
    best = Window.partitionBy("user_idx").orderBy(
        F.col("score" if rank_by == "probability" else "logit").desc(), "item_idx")
    return top.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def bce_loss(scored: DataFrame, pos_weights: list[float | None]) -> DataFrame:
    """Mean BCE on logits per positive-class weight: (pos_weight, rows, loss).

    Row loss is ``w*y*softplus(-z) + (1-y)*softplus(z)`` with a numerically
    stable softplus; the mean is over rows.
    """
    z = F.col("logit")
    y = F.col("label").cast("double")

    def softplus(t):
        return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))

    aggs = []
    for i, w in enumerate(pos_weights):
        wv = 1.0 if w is None else float(w)
        loss = F.lit(wv) * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
        aggs.append(F.avg(loss).alias(f"_l{i}"))
    row = scored.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    stack = ", ".join(f"CAST({1.0 if w is None else float(w)} AS DOUBLE), _l{i}"
                      for i, w in enumerate(pos_weights))
    return row.selectExpr(f"stack({len(pos_weights)}, {stack}) as (pos_weight, loss)",
                          "CAST(_n AS BIGINT) as rows").select("pos_weight", "rows", "loss")


# ----------------------------------------------------------------- model I/O

class MissingModelError(FileNotFoundError):
    pass


def save_model(model: NetworkModel, path: str) -> None:
    """Write embeddings and dense layers as Parquet and the architecture as JSON."""
    spark = model.user_emb.sparkSession
    model.user_emb.select("idx", "vec").write.mode("overwrite").parquet(f"{path}/user_embeddings")
    model.item_emb.select("idx", "vec").write.mode("overwrite").parquet(f"{path}/item_embeddings")
    rows = []
    for i, layer in enumerate(model.layers):
        params = {"weight": layer.weight, "bias": layer.bias}
        if layer.has_bn:
            params.update(bn_gamma=layer.bn_gamma, bn_beta=layer.bn_beta,
                          bn_mean=layer.bn_mean, bn_var=layer.bn_var,
                          bn_eps=np.array([layer.bn_eps]))
        for name, arr in params.items():
            a = np.asarray(arr, dtype=np.float64)
            rows.append((i, name, [int(s) for s in a.shape], a.reshape(-1).tolist()))
    rows.append((len(model.layers), "out_weight", [int(model.out_weight.shape[0])],
                 np.asarray(model.out_weight, dtype=np.float64).tolist()))
    rows.append((len(model.layers), "out_bias", [1], [float(model.out_bias)]))
    (spark.createDataFrame(rows, "layer int, param string, shape array<int>, values array<double>")
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/dense_layers"))
    manifest = json.dumps(model.architecture(), sort_keys=True)
    (spark.createDataFrame([(manifest,)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/manifest"))


def load_model(spark: SparkSession, path: str) -> NetworkModel:
    try:
        manifest = json.loads(spark.read.text(f"{path}/manifest").first()["value"])
    except Exception as exc:
        raise MissingModelError(f"no model at {path}") from exc
    dense = spark.read.parquet(f"{path}/dense_layers").collect()
    by_layer: dict[int, dict[str, np.ndarray]] = {}
    for r in dense:
        by_layer.setdefault(r["layer"], {})[r["param"]] = np.array(
            r["values"], dtype=np.float64).reshape(r["shape"])
    n_hidden = len(manifest["hidden"])
    layers = []
    for i in range(n_hidden):
        p = by_layer[i]
        layers.append(DenseLayer(
            weight=p["weight"], bias=p["bias"], bn_gamma=p.get("bn_gamma"),
            bn_beta=p.get("bn_beta"), bn_mean=p.get("bn_mean"), bn_var=p.get("bn_var"),
            bn_eps=float(p["bn_eps"][0]) if "bn_eps" in p else 1e-5))
    out = by_layer[n_hidden]
    known = {"embedding_dim", "hidden", "activation", "batchnorm", "dropout", "n_users",
             "n_items", "seed"}
    return NetworkModel(
        user_emb=spark.read.parquet(f"{path}/user_embeddings"),
        item_emb=spark.read.parquet(f"{path}/item_embeddings"),
        layers=layers, out_weight=out["out_weight"], out_bias=float(out["out_bias"][0]),
        activation=manifest["activation"], dropout=manifest["dropout"],
        dim=manifest["embedding_dim"], n_users=manifest["n_users"], n_items=manifest["n_items"],
        seed=manifest["seed"], extra={k: v for k, v in manifest.items() if k not in known})
