"""Score toxicity by comparing Kneser-Ney language models of toxic and ordinary texts.

Words are split into tokens (`piece` in column names) of up to four characters, so that rare forms
of a word share statistics. Each class c has an interpolated bigram model over the tokens:

    P_c(w | h) = kept_c(h w) / count_c(h .)  +  backoff_c(h) * P_c(w)
    P_c(w)     = kept_c(. w) / types_c       +  backoff_c    * P_shared(w)

The second line uses Kneser-Ney continuation counts (the number of distinct tokens preceding w),
and P_shared pools those counts over both classes. `kept` is the count after discounting, and the
mass removed goes to the backoff. The discount grows with the count expected from the other class.
An n-gram that is rare, or common to both classes, therefore gets its probability from the shared
counts and carries no class signal, regardless of class imbalance.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.once import compute_once
from rowferry.llm.calibration import Calibration
from rowferry.llm.expressions import text_or_empty
from rowferry.llm.frames import (
    pack_document,
    join_spread,
    checkpoint_and_cleanup,
    text_key,
    unpack_document,
)
from rowferry.llm.ordering import with_rank
from rowferry.llm.sieve import flag_possible_matches, bloom_anti_join

MAX_LABELLED = 1_000_000
BROADCAST_ROWS = 1_000_000

_CLASSES = ("toxic", "ordinary")
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]{1,4}"
# Marks the start and end of a text's token sequence.
_BOUNDARY_TOKEN = ""


@dataclass(frozen=True)
class Discount:
    """A count discount of `fixed` plus `contrast` times the count expected from the other class."""

    fixed: float
    contrast: float

    def kept(self, count: Column, other_count: Column, size_ratio: float) -> Column:
        """Return the discounted count for a class `size_ratio` times as large as the other."""
        expected = (other_count + self.fixed) * size_ratio
        return F.greatest(count - self.fixed - self.contrast * expected, F.lit(0.0))


@dataclass(frozen=True)
class Smoothing:
    """Discounts for bigrams (`pairs`) and unigrams (`pieces`).

    The bigram discount is large because a passage duplicated across a few texts of one class
    inflates all its bigram counts. Such duplicates do not affect unigram continuation counts.
    """

    pairs: Discount = Discount(fixed=8.0, contrast=24.0)
    pieces: Discount = Discount(fixed=2.0, contrast=3.0)


@dataclass(frozen=True)
class LikelihoodRatio:
    """log P_toxic(w | h) - log P_ordinary(w | h), as a sum of terms.

    Every token contributes `base`. `terms` holds `gram, weight` for the unigrams and bigrams with
    a nonzero additional weight.
    """

    base: float
    terms: DataFrame

    def per_piece(self, docs: DataFrame, broadcast_rows: int) -> DataFrame:
        """Return `key, log_ratio` for each row of `docs`, averaged over the text's tokens."""
        can_broadcast = self.terms.count() <= broadcast_rows

        def join_weights(df: DataFrame, join_key: str) -> DataFrame:
            terms = self.terms.toDF(join_key, f"{join_key}_weight")
            if can_broadcast:
                return df.join(F.broadcast(terms), join_key, "left")
            return join_spread(df, terms, [join_key], spread_by="key", how="left")

        ngrams = (
            docs.select(text_key(), _tokenize())
            .withColumn("n_pieces", F.size("pieces") + 1)
            .select("key", "n_pieces", F.inline(F.arrays_zip(*_align_bigram_tokens())))
            .withColumns({name: F.xxhash64(name) for name in ("context", "piece")})
            .withColumn("pair", _bigram_hash())
        )
        weight = F.zeroifnull("piece_weight") + F.zeroifnull("pair_weight")
        is_end = F.col("piece") == F.xxhash64(F.lit(_BOUNDARY_TOKEN))
        if not can_broadcast:
            ngrams = checkpoint_and_cleanup(
                self._possibly_weighted(ngrams, also=is_end)
            )
        weighted = join_weights(join_weights(ngrams, "piece"), "pair").filter(
            is_end | (weight != 0)
        )
        # Each input row has one end token, so counting them gives the number of rows per key.
        n_rows = F.count_if(is_end)
        mean = self.base + F.sum(weight) / (n_rows * F.col("n_pieces"))
        return (
            weighted.groupBy("key", "n_pieces")
            .agg(F.array_repeat(mean, n_rows.cast("int")).alias("ratios"))
            .select("key", F.explode("ratios").alias("log_ratio"))
        )

    def _possibly_weighted(self, ngrams: DataFrame, also: Column) -> DataFrame:
        """Prefilter to rows whose unigram or bigram may have a weight, or that satisfy `also`."""
        flagged = ngrams
        for join_key in ("piece", "pair"):
            terms = self.terms.withColumnRenamed("gram", join_key)
            flagged = flag_possible_matches(
                flagged, f"{join_key}_known", F.col(join_key), terms
            )
        return flagged.filter(also | flagged.piece_known | flagged.pair_known).select(
            ngrams.columns
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated likelihood-ratio classifier that can be fitted once and score any corpus."""

    ratio: LikelihoodRatio
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        smoothing: Smoothing = Smoothing(),
        max_labelled: int = MAX_LABELLED,
        broadcast_rows: int = BROADCAST_ROWS,
    ) -> ToxicityModel:
        """Fit a model on the documents for which `labels` has `doc_id, toxic` (0 or 1).

        Training uses a deterministic sample of at most `max_labelled` deduplicated texts. The same
        texts are used for calibration, since discounting stops the model from memorizing any
        single one. The sample's keys and the model's terms are each broadcast up to
        `broadcast_rows` rows and shuffle-joined above that, with the same result.

        Null labels are ignored, and conflicting labels resolve to toxic. If only one class is
        labelled, every score is that label; with no labels, every score is 0.
        """
        examples = checkpoint_and_cleanup(
            _select_training_examples(docs, labels, max_labelled)
        )
        lookup = (
            F.broadcast(examples) if examples.count() <= broadcast_rows else examples
        )
        texts = docs.select(text_key(), "doc_id", "text").join(lookup, "key")
        ratio = _fit_likelihood_ratio(texts, examples, smoothing)
        scored = ratio.per_piece(texts, broadcast_rows).distinct().join(lookup, "key")
        return cls(ratio, _fit_calibration(scored, ratio.base))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        base, *calibration_params = spark.read.parquet(f"{path}/constants").first()
        return cls(
            LikelihoodRatio(base, spark.read.parquet(f"{path}/terms")),
            Calibration(*calibration_params),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as two Parquet tables."""
        terms = self.ratio.terms
        terms.write.parquet(f"{path}/terms")
        constants = {"base": self.ratio.base, **asdict(self.calibration)}
        columns = (F.lit(value).alias(name) for name, value in constants.items())
        terms.sparkSession.range(0, 1, 1, 1).select(*columns).write.parquet(
            f"{path}/constants"
        )

    def score(self, docs: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
        """Return `doc_id, log_ratio, score` per row, where `score` is the probability of toxicity.

        Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows
        with a null id are each scored. Other columns are ignored, and empty input returns no
        rows.
        """
        return self._scored(docs, broadcast_rows).select(
            "key.doc_id", "log_ratio", "score"
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        broadcast_rows: int = BROADCAST_ROWS,
    ) -> DataFrame:
        """Return the rows whose `score` is below `threshold`, preserving all columns."""
        toxic = self._scored(docs, broadcast_rows).filter(F.col("score") >= threshold)
        return unpack_document(
            bloom_anti_join(docs.select(text_key(), pack_document()), toxic, "key")
        )

    def _scored(self, docs: DataFrame, broadcast_rows: int) -> DataFrame:
        score = self.calibration.of_column(_scale_log_ratio(self.ratio.base))
        return self.ratio.per_piece(docs, broadcast_rows).withColumn("score", score)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_labelled: int = MAX_LABELLED,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Fit a `ToxicityModel` on the labelled subset of `docs`, then score all documents."""
    model = ToxicityModel.fit(docs, labels, smoothing, max_labelled, broadcast_rows)
    return model.score(docs, broadcast_rows)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return `key, toxic, size` for at most `max_labelled` distinct texts."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    texts = docs.select(
        text_key(), "doc_id", (F.octet_length(text_or_empty()) + 1).alias("size")
    )
    deduplicated = checkpoint_and_cleanup(
        texts.join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
        .groupBy(F.col("key.content").alias("content"))
        .agg(
            F.min("key").alias("key"),
            F.max("toxic").alias("toxic"),
            F.max("size").alias("size"),
        )
    )
    # Avoid limit(), which would shuffle up to `max_labelled` rows from every task to a single one.
    ranked = with_rank(deduplicated, F.col("content"))
    return ranked.filter(F.col("before") < max_labelled).select("key", "toxic", "size")


def _tokenize() -> Column:
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0)
    return compute_once(tokens).alias("pieces")


def _align_bigram_tokens() -> tuple[Column, Column]:
    """Return two padded copies of `pieces` that align each `piece` with its preceding `context`."""
    return (
        F.array_prepend("pieces", _BOUNDARY_TOKEN).alias("context"),
        F.array_append("pieces", _BOUNDARY_TOKEN).alias("piece"),
    )


def _bigram_hash() -> Column:
    return F.xxhash64("context", "piece")


def _discount_counts(
    discount: Discount, suffix: str, sizes: dict[str, int]
) -> dict[str, Column]:
    """Discount each class's `<class>_<suffix>` column against that of the other class."""
    return {
        label: discount.kept(
            F.col(f"{label}_{suffix}"),
            F.col(f"{other}_{suffix}"),
            sizes[label] / sizes[other],
        )
        for label, other in (_CLASSES, reversed(_CLASSES))
    }


def _compute_smoothed_totals(
    df: DataFrame, columns: dict[str, Column]
) -> dict[str, float]:
    """Sum each of `columns`, adding one to each total to avoid division by zero."""
    sums = df.agg(
        *(F.sum(column).alias(name) for name, column in columns.items())
    ).first()
    return {name: 1 + (total or 0) for name, total in sums.asDict().items()}


def _count_ngrams(
    texts: DataFrame, examples: DataFrame, smoothing: Smoothing
) -> DataFrame:
    """Compute bigram document frequencies and aggregate them into the statistics the models need.

    Rows with a `context` are bigrams whose discounted count, `<class>_kept`, is positive in either
    class. Rows with a null `context` are unigrams: `<class>_types` is the continuation count, and
    `<class>_count` and `<class>_kept` are totals over the bigrams that start with the token.
    """
    in_class = {"toxic": F.col("toxic"), "ordinary": ~F.col("toxic")}
    sizes = _compute_smoothed_totals(
        examples, {c: F.when(in_class[c], F.col("size")) for c in _CLASSES}
    )
    bigrams = F.zip_with(
        *_align_bigram_tokens(), lambda context, token: F.concat_ws(" ", context, token)
    )
    tokens = F.split("pair", " ")
    discounted = _discount_counts(smoothing.pairs, "count", sizes)
    bigram_counts = (
        texts.select("toxic", _tokenize())
        .select("toxic", F.explode(F.array_distinct(bigrams)).alias("pair"))
        .groupBy("pair")
        .agg(*(F.count_if(in_class[c]).alias(f"{c}_count") for c in _CLASSES))
        .withColumns({"context": F.xxhash64(tokens[0]), "piece": F.xxhash64(tokens[1])})
        .withColumns({f"{c}_kept": discounted[c] for c in _CLASSES})
        .withColumns({f"{c}_types": F.signum(f"{c}_count") for c in _CLASSES})
    )
    measures = {f"{c}_{m}": m for c in _CLASSES for m in ("types", "count", "kept")}

    def build_entry(context: Column, token_col: str, *included: str) -> Column:
        values = (
            F.col(name) * int(measure in included) for name, measure in measures.items()
        )
        fields = (
            value.alias(name) for name, value in zip(measures, values, strict=True)
        )
        return F.struct(
            context.alias("context"), F.col(token_col).alias("piece"), *fields
        )

    null_context = F.lit(None).cast("long")
    entries = F.array(
        build_entry(null_context, "piece", "types"),
        build_entry(null_context, "context", "count", "kept"),
        build_entry(F.col("context"), "piece", "kept"),
    )
    return (
        bigram_counts.select(F.inline(entries))
        .filter(F.isnull("context") | (F.greatest("toxic_kept", "ordinary_kept") > 0))
        .groupBy("context", "piece")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _fit_likelihood_ratio(
    texts: DataFrame, examples: DataFrame, smoothing: Smoothing
) -> LikelihoodRatio:
    """Fit both language models on the training `texts` and return their log-likelihood ratio."""
    counts = checkpoint_and_cleanup(_count_ngrams(texts, examples, smoothing))
    unigrams, bigrams = counts.filter(F.isnull("context")), counts.filter(
        F.isnotnull("context")
    )
    n_types = _compute_smoothed_totals(
        unigrams, {c: F.col(f"{c}_types") for c in _CLASSES}
    )
    discounted = _discount_counts(smoothing.pieces, "types", n_types)
    backoff = {
        c: 1 - (total - 1) / n_types[c]
        for c, total in _compute_smoothed_totals(unigrams, discounted).items()
    }
    shared_prob = (F.col("toxic_types") + F.col("ordinary_types")) / sum(
        n_types.values()
    )
    base = math.log(backoff["toxic"] / backoff["ordinary"])

    def pack_by_class(name: str, values: dict[str, Column]) -> Column:
        return F.struct(*(value.alias(c) for c, value in values.items())).alias(name)

    def log_ratio(class_values: Column) -> Column:
        return F.log(class_values["toxic"] / class_values["ordinary"])

    context_counts = {c: F.greatest(f"{c}_count", F.lit(1)) for c in _CLASSES}
    unigrams = unigrams.select(
        "piece",
        pack_by_class(
            "alone",
            {
                c: discounted[c] / n_types[c] + backoff[c] * shared_prob
                for c in _CLASSES
            },
        ),
        pack_by_class("begun", context_counts),
        pack_by_class(
            "backoff", {c: 1 - F.col(f"{c}_kept") / context_counts[c] for c in _CLASSES}
        ),
    )
    contexts = unigrams.select(F.col("piece").alias("context"), "begun", "backoff")
    bigrams = join_spread(
        bigrams, unigrams.select("piece", "alone"), ["piece"], spread_by="context"
    )
    bigrams = join_spread(bigrams, contexts, ["context"], spread_by="piece")
    backoff_counts = {
        c: F.col("begun")[c] * F.col("backoff")[c] * F.col("alone")[c] for c in _CLASSES
    }
    gain = pack_by_class(
        "gain", {c: 1 + F.col(f"{c}_kept") / backoff_counts[c] for c in _CLASSES}
    )

    unigram_weight = log_ratio(F.col("alone")) - base + log_ratio(F.col("backoff"))
    terms = (
        unigrams.select(F.col("piece").alias("gram"), unigram_weight.alias("weight"))
        .union(bigrams.select(_bigram_hash(), log_ratio(gain)))
        # Quantize to multiples of a power of two so that sums are exact and order-independent.
        .withColumn("weight", F.rint(F.col("weight") * 2**20) / 2**20)
        .filter(F.col("weight") != 0)
    )
    return LikelihoodRatio(round(base, 9), checkpoint_and_cleanup(terms))


def _scale_log_ratio(base: float) -> Column:
    """Return the calibration input: the signed square root of `log_ratio` minus `base`."""
    # Ordinary texts cluster at the base while toxic ones have a long upper tail. The square root
    # compresses that tail so that a few outliers do not dominate the calibration curve.
    centered = F.col("log_ratio") - base
    return F.signum(centered) * F.sqrt(F.abs(centered))


def _fit_calibration(examples: DataFrame, base: float) -> Calibration:
    """Fit the mapping from scaled log ratio to toxicity probability on the scored examples."""
    table = examples.select(_scale_log_ratio(base).alias("evidence"), "toxic").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    scores, is_toxic = (column.to_numpy() for column in table.columns)
    if is_toxic.all() or not is_toxic.any():
        return Calibration(
            slope=0.0, intercept=math.inf if is_toxic.any() else -math.inf
        )
    return Calibration.fit(scores, is_toxic)
