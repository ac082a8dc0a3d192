"""Secret detection and redaction using regex rules and a Markov randomness model.

A scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from riskloom.llm.randomness import RandomnessModel
from riskloom.llm.spans import find_match_spans, merge_spans, replace_spans, span

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretRule:
    """Flags matches of ``pattern`` whose capture ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    def spans(self, text: Column) -> Column:
        """Return the full span of each valid match. Rejected matches still mask overlapping ones."""
        return F.filter(
            find_match_spans(text, self.pattern),
            lambda match: length(
                regexp_extract(match["text"], self.pattern, self.group)
            )
            >= self.min_chars,
        )


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects matches of ``rules``, plus random-looking strings reported as kind ``random``.

    A random-looking string is a run of at least ``min_chars`` base64 or base64url characters that
    contains a letter and has a log-likelihood ratio of at least ``min_log_ratio`` under ``model``.
    """

    model: RandomnessModel
    rules: tuple[SecretRule, ...] = SECRET_RULES
    min_chars: int = 16
    min_log_ratio: float = 10.0

    def spans(self, text: Column) -> Column:
        """Return spans with their ``kind``, sorted by start, then rule order. Kinds may overlap."""
        spans_by_kind = {rule.kind: rule.spans(text) for rule in self.rules}
        spans_by_kind[RANDOM_KIND] = F.filter(
            find_match_spans(text, f"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}"),
            lambda candidate: candidate["text"].rlike("[A-Za-z]")
            & (
                self.model.log_likelihood_ratio(candidate["text"]) >= self.min_log_ratio
            ),
        )

        def to_sortable_spans(rule_idx: int, kind: str) -> Column:
            rule_fields = lit(rule_idx).alias("place"), lit(kind).alias("kind")
            return transform(
                spans_by_kind[kind],
                lambda match: struct(
                    match["start"].alias("start"),
                    *rule_fields,
                    match["end"].alias("end"),
                ),
            )

        sorted_spans = sort_array(
            concat(*(to_sortable_spans(*entry) for entry in enumerate(spans_by_kind)))
        )
        return transform(
            sorted_spans,
            lambda match: span(
                match["start"], match["end"], match["kind"].alias("kind")
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the :meth:`spans` of its full text, as ``secrets``.

        A null or empty text has no secrets. Null and duplicate ids pass through, and empty input
        yields no rows. There is no limit on text length or secret count. Other columns are ignored.
        """
        return docs.select("doc_id", self.spans(col("text")).alias("secrets"))

    def redact(self, docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
        """Replace each merged secret span with ``replacement``. Clean and null texts are unchanged."""
        text = col("text")
        return docs.withColumn(
            "text", replace_spans(text, merge_spans(self.spans(text)), replacement)
        )
