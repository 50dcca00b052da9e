"""Finds candidate PII spans in text and builds their format and context features."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import let

CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


@dataclass(frozen=True)
class SpanDetector:
    """Detects the leftmost non-overlapping matches of `pattern` in texts that match the `clue` prefilter.

    A match that passes `is_certain` needs no model scoring. Patterns are possessive and match only at the
    start of a run of their characters, which keeps matching time linear and stack depth constant on any input.
    """

    kind: str
    clue: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


# Formats that can be validated: valid matches are marked certain, and invalid ones are dropped.
STRICT_DETECTORS = (
    SpanDetector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    SpanDetector("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    SpanDetector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    SpanDetector(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
# Ambiguous formats that also occur in non-PII text. Matches may overlap each other and the strict matches.
LOOSE_DETECTORS = (
    SpanDetector(
        "maskedmail",
        r"[(\[](?i:at)[)\]]| (?i:dot) ",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[(\[]at[)\]] ?| at )[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]++)++",
    ),
    SpanDetector(
        "host", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    # A run of 13 or more digits is a separate number, not a continuation of the preceding digit groups.
    SpanDetector(
        "number",
        "[0-9]",
        r"(?<![\w+])(?:\d{13,}+|[+(]?\d(?:[ ()./-]{0,2}+(?!\d{13})\d){6,}+)(?!\w)",
    ),
    SpanDetector(
        "iban", "[0-9]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?\b"
    ),
    SpanDetector(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+={0,2}",
    ),
)
SPAN_KINDS = [detector.kind for detector in STRICT_DETECTORS + LOOSE_DETECTORS]

# Keywords in the preceding context that suggest a span's type.
CUE_PATTERNS = {
    "secret_cue": "token|key|secret|password|passwd|bearer|auth|credential",
    "contact_cue": "call|tel|phone|mobile|fax|mail|contact|reach|write",
    "money_cue": "card|visa|account|iban|pay|transfer|bank",
    "identity_cue": "ssn|social security|passport|licen[cs]e no|tax",
    "network_cue": "ip|host|client|address|login",
    "public_cue": "isbn|doi|version|release|commit|sha|md5|checksum|order|invoice|sku|model|page|date|time|total|file",
}


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return candidate spans for each `doc` and `text`: `kind`, `start`, `end`, `certain`, `value` and context.

    Offsets are in code points. They are computed as a running sum of match and gap lengths, which avoids
    rescanning the text for each span.
    """
    prefilters = list(
        dict.fromkeys(detector.clue for detector in STRICT_DETECTORS + LOOSE_DETECTORS)
    )
    texts = texts.withColumn("clues", F.array(*map(F.col("text").rlike, prefilters)))
    matches = [
        F.when(
            F.col("clues")[prefilters.index(detector.clue)], _extract_matches(detector)
        )
        for detector in STRICT_DETECTORS + LOOSE_DETECTORS
    ]
    end_offset = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("doc", "kind").orderBy("number")
    )
    return (
        texts.select("doc", F.inline(F.flatten(F.array_compact(F.array(*matches)))))
        .repartition("doc")
        .dropDuplicates(["doc", "kind", "number"])
        .withColumn("end", end_offset)
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(
            F.col("certain")
            | F.col("kind").isin([detector.kind for detector in LOOSE_DETECTORS])
        )
        .drop("number", "gap")
    )


def features() -> dict[str, Column]:
    """Return the numeric feature columns for the output of `find_candidate_spans`."""
    value = F.col("value")
    before = F.lower("before")
    after = F.col("after")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    feature_columns = {
        **{
            f"is_{detector.kind}": F.col("kind") == detector.kind
            for detector in LOOSE_DETECTORS
        },
        "chars": F.length(value),
        "digits": count_matches("[0-9]"),
        "digit_runs": count_matches("[0-9]+"),
        "first_run": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "capitals": count_matches("[A-Z]") / F.length(value),
        "alternations": count_matches("[0-9][A-Za-z]|[a-z][A-Z]") / F.length(value),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "spaces": count_matches(" "),
        "slashes": count_matches("/"),
        "colons": count_matches(":"),
        "brackets": count_matches(r"[(\[]"),
        "is_hex": value.rlike(r"^\p{XDigit}++$"),
        "is_date": value.rlike(
            r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
        ),
        "is_assigned": before.rlike(r"[=:] ?[\"']?$"),
        "has_unit": after.rlike(r"^ ?(?:%|ms|km|kg|bytes|USD|EUR)\b"),
        **{
            name: before.rlike(rf"(?<![a-z])(?:{keywords})(?:s|ed|ing|ment)?(?![a-z])")
            for name, keywords in CUE_PATTERNS.items()
        },
    }
    return {name: column.cast("double") for name, column in feature_columns.items()}


def _extract_matches(detector: SpanDetector) -> Column:
    def build_span(value: Column, index: Column, gaps: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            index.alias("number"),
            value.alias("value"),
            (detector.is_certain(value) if detector.is_certain else F.lit(False)).alias(
                "certain"
            ),
            F.length(gaps[index]).alias("gap"),
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.split("text", detector.pattern)
        return F.when(
            F.size(matches) > 0,
            let(
                gaps,
                lambda bound_gaps: F.transform(
                    matches, lambda v, i: build_span(v, i, bound_gaps)
                ),
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), build_spans)
