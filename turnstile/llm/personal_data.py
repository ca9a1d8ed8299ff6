"""Find and mask personal data with Spark's own functions.

Regular expressions propose spans, validators (number ranges, digit counts, the
Luhn and mod-97 checksums) confirm them, and words that stand just before a span
raise its score, on which it depends whether plain account numbers count.  Everything runs inside the JVM.

Repetitions in the patterns are possessive and begin only where a run begins:
they match the same spans as plain ones, without backtracking or deep recursion
on texts that hold very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]++"

#: Countries by the length of their account numbers, spaces aside; also those that use such numbers without being in the registry.
#: The length tells where a number ends when capitals or digits follow it.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, countries in IBAN_COUNTRIES.items())


class Kind(NamedTuple):
    """A kind of personal data: its pattern, text that any match holds, words that speak for it, and its score without them."""

    name: str
    pattern: str
    needs: str
    context: str
    score: float


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", "@", "mail|contact|write", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", "card|visa|credit|payment", 0.8),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", "phone|tel|call|mobile|fax", 0.7),
    # Eight to twelve digits alone may be anything; a word before them must say that they are an account number.
    Kind("account", r"(?<![A-Za-z0-9+.,-])[0-9]{8,12}+(?![A-Za-z0-9]|[.,-][0-9])", "", r"account|acct|konto|compte|cuenta", 0.3),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "", "iban|account|bank|transfer", 0.9),
)
#: Code points before a span, back to the last match of its kind, in which context words count, and what they add to its score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.4
#: The score from which a span counts.  Only plain account numbers start below it.
LEAST_SCORE = 0.5
#: Matches in one text that are added up at a time.
BLOCK = 256


def _mod_97(iban: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to the end and letters read as 10 to 35."""
    turned = F.split(F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4)), "")
    value = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda sum_, c: (sum_ * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod_97(F.replace(value, F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _before(sizes: Column) -> Column:
    """The sum of all elements before each one.

    Appending to an array copies it, so sums are built in blocks, which keeps
    the work on very many matches in one text close to linear.
    """

    def sums(values: Column, first: Column) -> Column:
        none = F.struct(first.alias("sum"), F.array().cast("array<int>").alias("sums"))
        step = lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.array_append(done["sums"], done["sum"]).alias("sums"))
        return F.aggregate(values, none, step)["sums"]

    total = lambda block: F.aggregate(block, F.lit(0), lambda sum_, x: sum_ + x)
    last = F.floor((F.size(sizes) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK)))
    return _with(blocks, lambda parts: F.flatten(F.zip_with(parts, sums(F.transform(parts, total), F.lit(0)), sums)))


def _spans(kind: Kind, text: Column, found: Column) -> Column:
    """Spans of the matches that count.  The texts between the matches tell where each begins, and hold the words before it."""

    def part(gap: Column, value: Column) -> Column:
        return F.struct(F.length(gap).alias("gap"), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("context"), value.alias("value"))

    def span(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        known = F.lower(part["context"]).rlike(rf"\b(?:{kind.context})")
        score = F.when(known, min(1.0, kind.score + CONTEXT_SCORE)).otherwise(kind.score)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"), score.alias("score")
        )

    sizes = lambda parts: F.transform(parts, lambda p: p["gap"] + F.coalesce(F.length(p["value"]), F.lit(0)))
    spans = _with(F.zip_with(F.split(text, kind.pattern, -1), found, part), lambda parts: _with(sizes(parts), lambda n: F.zip_with(parts, _before(n), span)))
    return F.filter(spans, lambda s: s["value"].isNotNull() & (s["score"] >= LEAST_SCORE) & _valid(kind.name, s["value"]))


def with_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data`` to rows that have ``text``: an array of kind, start, end, value and score.

    Positions are code points, ``end`` exclusive.  Spans come by kind, then by
    start; those of one kind do not overlap.  Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    empty = F.array().cast("array<string>")
    may_hold = lambda kind: text.contains(kind.needs) if kind.needs else F.lit(True)
    found = docs.withColumn("_found", F.struct(*[F.when(may_hold(k), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(empty).alias(k.name) for k in kinds]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    spans = [F.when(F.size(F.col("_found")[k.name]) > 0, _spans(k, text, F.col("_found")[k.name])).otherwise(none) for k in kinds]
    return found.withColumn("personal_data", F.concat(*spans)).drop("_found")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap leave one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts"),
            ),
        ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))),
    )
    rest = lambda s: F.array_join(F.concat(s["parts"], F.array(F.substring(text, s["at"] + 1, F.length(text)))), "")
    return F.when(F.size(spans) == 0, text).otherwise(F.transform(F.array(state), rest)[0])
