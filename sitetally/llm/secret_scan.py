"""Scan documents for credentials and filter out false positives with a random forest.

A high-recall regex finds candidates: assigned values and long strings mixing letters and digits.
Most are checksums, names or placeholders. A random forest trained on reviewed findings classifies
them by length, character transitions, dictionary coverage, path and neighbouring words. The model
is fitted with MLlib and applied as a SQL expression, so a scan uses only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.expressions import bind_once
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.scratch import IntermediateTables, materialize

# Keywords that indicate a credential, a harmless value or a placeholder, respectively.
SECRET_WORDS = (
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd "
    "password private pwd secret signing token"
).split()
HARMLESS_WORDS = (
    "build checksum class color commit date digest etag file guid hash host id image integrity md "
    "name path public request revision sha time trace type url user uuid version"
).split()
PLACEHOLDER_WORDS = (
    "change changeme default dummy example fake here insert mock placeholder redacted replace "
    "sample test todo your"
).split()
# Path keywords that suggest sample data or production configuration, respectively.
SAMPLE_PATH_WORDS = (
    "doc docs example examples fixtures lock readme sample test tests".split()
)
PRODUCTION_PATH_WORDS = (
    "conf config deploy env prod production properties secrets settings".split()
)

_ASSIGNED_VALUE = (
    r"""(?<=[:=] {0,3}["']?)(?!//)[^\s"'`,;:=<>(){}\[\]][^\s"'`,;<>(){}\[\]]{7,}"""
)
_MIXED_WORD = (
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[\w+/-]+={0,2}"
)
_CANDIDATE = f"{_ASSIGNED_VALUE}|{_MIXED_WORD}"
_WORD_PART = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
_STANDALONE_WORD = r"(?<!\S)[a-z]{3,24}+(?![^\s.,;!?])"
_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_CONTEXT_CHARACTERS = 64
_FINDING_COLUMNS = ("value", "path", "before", "after")


def build_dictionary(
    docs: DataFrame, min_documents: int = 3, text_col: str = "text"
) -> DataFrame:
    """Return each standalone `word` that appears in at least `min_documents` documents.

    The secret, harmless and placeholder keywords are always included.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.col(text_col), F.lit(_STANDALONE_WORD), 0)
    )
    doc_frequencies = (
        docs.select(F.explode(words).alias("word")).groupBy("word").count()
    )
    keywords = [*SECRET_WORDS, *HARMLESS_WORDS, *PLACEHOLDER_WORDS]
    common_words = doc_frequencies.filter(
        (F.col("count") >= min_documents) & ~F.col("word").isin(keywords)
    )
    one_row = docs.sparkSession.range(1, numPartitions=1)
    return materialize(
        common_words.select("word").union(one_row.select(F.explode(F.lit(keywords))))
    )


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Extract candidate secrets and their surrounding text.

    Returns one row per candidate: `doc_id`, `path`, `start`, `end`, `value`, `before` and `after`.
    Offsets are in code points, zero-based and end-exclusive. Once reviewed and labelled with a
    boolean `is_secret`, these rows are the training data for `train_secret_filter`.
    """
    text = F.col(text_col).cast("string")
    split_docs = docs.filter(text.rlike("[0-9:=]")).select(
        F.col(id_col).alias("doc_id"),
        F.col(path_col).cast("string").alias("path"),
        F.xxhash64(text).alias("variant"),
        F.regexp_extract_all(text, F.lit(_CANDIDATE), 0).alias("values"),
        F.split(text, _CANDIDATE).alias("gaps"),
    )

    def add_context(gaps: Column) -> Column:
        return F.transform(
            "values",
            lambda value, i: F.struct(
                i.alias("number"),
                value.alias("value"),
                (F.length(gaps[i]) + F.length(value)).alias("advance"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    doc_key_cols = ["doc_id", "path", "variant"]
    end_offset = F.sum("advance").over(
        Window.partitionBy(*doc_key_cols).orderBy("number")
    )
    return (
        split_docs.select(
            *doc_key_cols, F.inline(bind_once(F.col("gaps"), add_context))
        )
        .distinct()
        .withColumn("end", end_offset)
        .withColumn("start", F.col("end") - F.length("value"))
        .select("doc_id", "path", "start", "end", "value", "before", "after")
    )


def _words(col_name: str) -> Column:
    """Tokenize a column into lowercase words, splitting snake_case and camelCase."""
    return F.transform(
        F.regexp_extract_all(col_name, F.lit(_WORD_PART), 0), lambda word: F.lower(word)
    )


def _build_feature_columns() -> dict[str, Column]:
    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    def count_keywords(words: Column, keywords: list[str]) -> Column:
        return F.size(F.array_intersect(words, F.lit(keywords)))

    length = F.greatest(F.length("value"), F.lit(1))
    preceding_words = F.reverse(_words("before"))
    previous_word = F.slice(preceding_words, 1, 1)
    nearby_words = F.slice(preceding_words, 1, 3)
    context_words = F.concat(
        F.slice(preceding_words, 1, 5), F.slice(_words("after"), 1, 3)
    )
    return {
        "length": length,
        "class_transitions": match_ratio(_CLASS_RUN),
        "letter_digit_transitions": match_ratio(
            "(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[._/:-]"),
        "dictionary_coverage": F.coalesce("covered", F.lit(0)) / length,
        "stand_in_value": count_keywords(_words("value"), PLACEHOLDER_WORDS),
        "sample_path": count_keywords(_words("path"), SAMPLE_PATH_WORDS),
        "live_path": count_keywords(_words("path"), PRODUCTION_PATH_WORDS),
        "secret_name": count_keywords(previous_word, SECRET_WORDS),
        "harmless_name": count_keywords(previous_word, HARMLESS_WORDS),
        "secret_nearby": count_keywords(nearby_words, SECRET_WORDS),
        "harmless_nearby": count_keywords(nearby_words, HARMLESS_WORDS),
        "stand_in_nearby": count_keywords(context_words, PLACEHOLDER_WORDS),
    }


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    value_words = (
        findings.select("value")
        .distinct()
        .withColumn("word", F.explode(_words("value")))
    )
    known_words = skew_aware_join(
        value_words,
        dictionary.select("word"),
        ["word"],
        "left_semi",
        spread_by=["value"],
    )
    coverage = known_words.groupBy("value").agg(
        F.sum(F.length("word")).alias("covered")
    )
    features = F.array(
        *(feature.cast("double") for feature in _build_feature_columns().values())
    )
    with_coverage = skew_aware_join(
        findings, coverage, ["value"], "left", spread_by=["before"]
    )
    return with_coverage.withColumn("features", features)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib debug string to SQL over the feature array `x`."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


@dataclass(frozen=True)
class SecretFilter:
    """A random forest stored as one SQL expression per tree, with its training dictionary."""

    trees: tuple[str, ...]
    dictionary: DataFrame

    def score(self, findings: DataFrame) -> DataFrame:
        """Return all rows and columns, plus `score`: the fraction of trees predicting a secret."""
        rows = findings.select(F.struct("*").alias("row"), *_coalesce_finding_columns())
        votes = F.expr(f"transform(array(features), x -> {' + '.join(self.trees)})[0]")
        scored_row = F.col("row").withField("score", votes / len(self.trees))
        return (
            _with_features(rows, self.dictionary)
            .select(scored_row.alias("row"))
            .select("row.*")
        )


def _coalesce_finding_columns() -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _FINDING_COLUMNS
    ]


def train_secret_filter(
    findings: DataFrame,
    dictionary: DataFrame,
    num_trees: int = 40,
    max_depth: int = 7,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings with `value`, `path`, `before`, `after` and `is_secret`.

    Unlabelled rows are dropped, other nulls become empty strings, and rows are deduplicated.
    Training needs both classes; if either is missing, the filter flags every candidate as a secret.

    Args:
        max_training_rows: Maximum size of the training sample, which is selected by row hash.
    """
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    sample_hash = F.xxhash64(*_FINDING_COLUMNS, "label", F.lit(seed))
    with IntermediateTables() as intermediates:
        labelled, row_count, secret_count = intermediates.store_and_measure(
            findings.select(*_coalesce_finding_columns(), label).dropna().distinct(),
            F.count("*"),
            F.count_if(F.col("label") == 1),
        )
        if secret_count in (0, row_count):
            return SecretFilter(("1.0D",), dictionary)
        sampled = labelled.filter(
            sample_hash / 2.0**64 + 0.5 <= max_training_rows / row_count
        )
        training_data = (
            _with_features(sampled, dictionary)
            .orderBy(sample_hash)
            .limit(max_training_rows)
            .select("label", array_to_vector("features").alias("features"))
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        forest = classifier.fit(intermediates.store(training_data))
    tree_descriptions = (
        iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
    )
    return SecretFilter(tuple(map(_tree_to_sql, tree_descriptions)), dictionary)


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return the output of `find_candidates` with `score` and `is_secret` columns added.

    The `min_score` threshold is inclusive. Null text has no candidates, a null path matches no path
    keywords, and texts are never truncated. IDs only label the results, so they may be null or
    duplicated; identical rows are reported once. Other columns are ignored, and empty input
    produces empty output.
    """
    candidates = materialize(find_candidates(docs, id_col, text_col, path_col))
    return secret_filter.score(candidates).withColumn(
        "is_secret", F.col("score") >= min_score
    )
