"""Model-based imputation, for columns where a single median or mode is too coarse.

Models are fitted on all ``train`` rows and all labels. Null or unseen features need no special handling.
The input is scanned more than once, so it should be materialized or cheap to recompute.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.cells import column, finite_or_null, quoted
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import Scratch, materialize

ROLE_COLUMN = "row_role"
TRAIN, TEST, FILL = "train", "test", "fill"

_AMOUNT_FEATURES = 2**9
_RIDGE_PENALTY = 0.01
_IRLS_ITERATIONS = 3

# Smooth per-label token rates toward the global rate with this pseudo-count, and add this fraction of it as a floor.
_PRIOR_ROWS, _BACKGROUND_SHARE = 20, 0.1
# Scores are summed as fixed-point integers so that summation order cannot change a prediction.
_SCORE_SCALE = 1e6
# Bias token added to every row so that every label is a candidate.
_COMMON_TOKEN = ""
# Approximate tokens per row block and labels per band. A task holds one block and its weights for one band.
_BLOCK_TOKENS, _BAND_LABELS = 2**19, 256


def assign_split_roles(
    df: DataFrame, is_labeled: Column, id_column: str, folds: int = 5
) -> DataFrame:
    """Add ``row_role``: ``fill`` where the target is unknown, else ``test`` for one id in ``folds``, else ``train``.

    Splitting by id keeps a record's near-duplicates in the same split, which prevents train/test leakage.
    """
    split_role = F.when(column(id_column) % folds == 0, TEST).otherwise(TRAIN)
    return df.withColumn(ROLE_COLUMN, F.when(is_labeled, split_role).otherwise(FILL))


def predict_amount(
    df: DataFrame, target: str, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` of a positive, long-tailed amount, using robust regression on its logarithm.

    Ridge regression on hashed features is fitted by iteratively reweighted least squares (IRLS). This
    downweights sentinel values such as 999999999 while still fitting segments with legitimately high amounts.
    Predictions are clamped to the training range, and are null if there are no ``train`` rows.

    Args:
        categorical: Categorical feature columns. Null is treated as its own category.
        numeric: Numeric feature columns, which are log-transformed.
    """
    log_features = {
        f"_size_{i}": F.coalesce(_log_size(name), F.lit(0.0))
        for i, name in enumerate(numeric)
    }
    categorical_exprs = [
        *map(column, categorical),
        *(_log_size(name).isNull() for name in numeric),
    ]
    inputs = {
        **log_features,
        **{f"_trait_{i}": _to_token(expr) for i, expr in enumerate(categorical_exprs)},
    }
    input_df = df.withColumns({**inputs, "_label": F.log(quoted(target))})
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="_features", numFeatures=_AMOUNT_FEATURES
    )
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        predictionCol="_fitted",
        regParam=_RIDGE_PENALTY,
        solver="normal",
    )
    examples = (
        input_df.filter(F.col(ROLE_COLUMN) == TRAIN)
        .groupBy(*inputs, "_label")
        .agg(F.count("*").alias("_weight"))
    )
    with Scratch(df.sparkSession, "training") as scratch:
        train_df, bounds = scratch.store_observed(
            examples, lowest=F.min("_label"), highest=F.max("_label")
        )
        if bounds["lowest"] is None or math.isclose(
            bounds["lowest"], bounds["highest"]
        ):
            return df.withColumn(
                "prediction", F.exp(F.lit(bounds["lowest"]).cast("double"))
            )
        train_df = hasher.transform(train_df)
        model = regression.fit(train_df)
        for _ in range(_IRLS_ITERATIONS):
            cauchy_weight = F.col("_weight") / (
                1 + (F.col("_label") - F.col("_fitted")) ** 2
            )
            model = regression.fit(
                model.transform(train_df)
                .withColumn("_weight", cauchy_weight)
                .drop("_fitted")
            )
    clamped = F.least(
        F.greatest("_fitted", F.lit(bounds["lowest"])), F.lit(bounds["highest"])
    )
    predictions = model.transform(hasher.transform(input_df))
    return predictions.select(
        *map(quoted, df.columns), F.exp(clamped).alias("prediction")
    )


def predict_label(
    df: DataFrame,
    target: str,
    text_column: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Add a ``prediction`` of a string label, using naive Bayes on tokenized text and the other features.

    The model is a table of weights by token and label. Each block of rows is joined to the weights of its
    own tokens, so the vocabulary and label set can be any size and are never collected to the driver. Every
    label is scored for every row, but each task emits only the best. Predictions are null if there are no
    ``train`` rows. Ties are broken by smallest label.

    Args:
        categorical: Categorical feature columns. Null is treated as its own category.
        numeric: Numeric feature columns, which are binned on a log scale.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce(quoted(text_column), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    inputs = {name: column(name) for name in categorical} | {
        name: F.floor(3 * _log_size(name)) for name in numeric
    }
    features = F.array(
        F.lit(_COMMON_TOKEN),
        *(F.concat(F.lit(name), _to_token(expr)) for name, expr in inputs.items()),
    )
    tokens = F.array_distinct(
        F.transform(F.concat(words, features), lambda token: F.xxhash64(token))
    )
    tokens_df = df.withColumns(
        {"_row": F.monotonically_increasing_id(), "_tokens": tokens}
    )
    tokens_df, stats = Scratch(df.sparkSession, "tokens").store_observed(
        tokens_df, tokens=F.avg(F.size("_tokens"))
    )

    train_df = tokens_df.filter(
        (F.col(ROLE_COLUMN) == TRAIN) & column(target).isNotNull()
    )
    model, num_bands = _fit_token_weights(
        train_df.select(column(target).alias("label"), "_tokens")
    )
    if not num_bands:
        return df.withColumn(
            "prediction", F.lit(None).cast(df.select(column(target)).schema[0].dataType)
        )
    scores = _best_label_per_band(
        tokens_df,
        model,
        num_bands,
        block_rows=math.ceil(_BLOCK_TOKENS / stats["tokens"]),
    )
    predictions = scores.groupBy("_row").agg(
        F.min(F.struct(-F.col("score"), "label"))["label"].alias("prediction")
    )
    return tokens_df.join(predictions, "_row", "left").select(
        *map(quoted, df.columns), "prediction"
    )


def _fit_token_weights(train_df: DataFrame) -> tuple[DataFrame, int]:
    """Fit the model and return it with the number of bands that its labels are hash-partitioned into.

    Per ``token`` and ``band``, the model holds a sparse vector of ``weights`` indexed by ``places``, the
    labels' ranks within the band. The common token also lists the band's ``candidates`` in index order,
    each a ``label`` with its log ``prior``.

    Each label that co-occurs with a token gets its own rate, and the remaining labels share a baseline
    rate. A weight is the log ratio of the two, so it is zero for the remaining labels and is not stored.
    """
    with Scratch(train_df.sparkSession, "token-counts") as scratch:
        sizes = train_df.groupBy("label").agg(F.count("*").alias("size"))
        sizes, totals = scratch.store_observed(
            sizes, size=F.sum("size"), labels=F.count("*")
        )
        num_bands = math.ceil(totals["labels"] / _BAND_LABELS)
        index = F.row_number().over(Window.partitionBy("band").orderBy("label")) - 1
        labels = sizes.withColumn(
            "band", F.pmod(F.xxhash64("label"), F.lit(num_bands))
        ).withColumn("place", index)
        pairs = train_df.select("label", F.explode("_tokens").alias("token"))
        counts = scratch.store(pairs.groupBy("token", "label").count())
        token_totals = counts.groupBy("token").agg(F.sum("count").alias("uses"))

        total_rows = F.lit(totals["size"]).cast("bigint")
        global_rate = F.col("uses") / total_rows

        def log_rate(count: Column, size: Column) -> Column:
            return F.log(
                (count + _PRIOR_ROWS * global_rate) / (size + _PRIOR_ROWS)
                + _BACKGROUND_SHARE * global_rate
            )

        baseline_rows = total_rows - F.sum("size").over(Window.partitionBy("token"))
        weight = log_rate(F.col("count"), F.col("size")) - log_rate(
            F.lit(0), baseline_rows
        )
        terms = {"prior": F.log(F.col("size") / total_rows), "weight": weight}
        scaled_terms = {
            name: (term * _SCORE_SCALE).cast("bigint") for name, term in terms.items()
        }
        weights_df = (
            lookup_join(counts, labels, ["label"])
            .join(token_totals, "token")
            .withColumns(scaled_terms)
        )
        candidate = F.when(
            F.col("token") == F.xxhash64(F.lit(_COMMON_TOKEN)),
            F.struct("place", "label", "prior"),
        )
        model = weights_df.groupBy("token", "band").agg(
            F.collect_list(F.struct("place", "weight")).alias("votes"),
            F.sort_array(F.collect_list(candidate)).alias("candidates"),
        )
        # Two primitive arrays are much smaller to shuffle than one array of structs.
        model = model.withColumns(
            {"places": F.col("votes.place"), "weights": F.col("votes.weight")}
        ).drop("votes")
        return materialize(model, "token-weights"), num_bands


def _best_label_per_band(
    tokens_df: DataFrame, model: DataFrame, num_bands: int, block_rows: int
) -> DataFrame:
    """Return the highest ``score`` and its ``label`` per ``_row`` and band, breaking ties by smallest label.

    A token's weights are shuffled once per block that uses it, regardless of how many rows contain it.
    """

    # Nested so that it is pickled by value for executors that do not have this package installed.
    def score_block(batch: pa.Table, weight_table: pa.Table) -> pa.Table:
        # A band with no labels produces no output rows.
        if not weight_table.num_rows:
            batch = batch.slice(0, 0)
        unseen_index = weight_table.num_rows
        token_indices = pc.index_in(
            pc.list_flatten(batch["_tokens"]), weight_table["token"]
        ).fill_null(unseen_index)
        token_indices = token_indices.to_numpy().astype(np.intp)
        lengths = pc.list_value_length(batch["_tokens"]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        parent_indices = pc.list_parent_indices(weight_table["places"]).to_numpy()
        label_indices, weights = (
            pc.list_flatten(weight_table[name]).to_numpy()
            for name in ("places", "weights")
        )
        candidates = pc.list_flatten(weight_table["candidates"]).combine_chunks()

        max_score = np.full(batch.num_rows, np.iinfo(np.int64).min)
        argmax = np.zeros(batch.num_rows, np.int64)
        for label_index, prior in enumerate(candidates.field("prior").to_numpy()):
            label_mask = label_indices == label_index
            token_weights = np.zeros(unseen_index + 1, np.int64)
            token_weights[parent_indices[label_mask]] = weights[label_mask]
            score = prior + np.add.reduceat(token_weights[token_indices], offsets)
            argmax[score > max_score] = label_index
            max_score = np.maximum(max_score, score)
        return pa.table(
            {
                "_row": batch["_row"],
                "score": max_score,
                "label": candidates.field("label").take(argmax),
            }
        )

    block = F.expr(f"_row div {block_rows}").alias("block")
    band = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_bands - 1))).alias(
        "band"
    )
    blocks_df = tokens_df.select(block, band, "_row", "_tokens")
    weights_df = (
        tokens_df.select(block, F.explode("_tokens").alias("token"))
        .distinct()
        .join(model, "token")
    )
    label_type = model.schema["candidates"].dataType.elementType["label"].dataType
    cogrouped = blocks_df.groupBy("block", "band").cogroup(
        weights_df.groupBy("block", "band")
    )
    return cogrouped.applyInArrow(
        score_block, f"_row bigint, score bigint, label {label_type.simpleString()}"
    )


def _log_size(name: str) -> Column:
    size = finite_or_null(column(name))
    return F.when(size >= 0, F.log1p(size))


def _to_token(value: Column) -> Column:
    """Encode a value as a non-null string that cannot collide with a word token."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("?"))
