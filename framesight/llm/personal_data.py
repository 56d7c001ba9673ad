"""Find personal data: exact patterns first, then spans that boosted trees judge alike.

E-mail addresses, IP addresses, card and phone numbers that pass their checks are always found.
Generators with high recall also propose spans that may overlap: numbers that failed a check, phone
numbers without a country code, IPv6 addresses, account numbers and keys.  Boosted trees learn from
the proposals that a check, a common format or a telling word before them confirms, and see only
their format and surroundings.  Of proposals above a calibrated probability, the likeliest of those
that overlap is added.  Everything runs as DataFrame expressions, in time that grows with the text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesight.llm.barrier import with_computed
from framesight.session import materialize

KINDS = ["email", "ip", "card", "phone"]
MORE_KINDS = ["local_phone", "ipv6", "account", "key"]
MIN_PRECISION = 0.98

_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_RUN = r"[\x20().0-9+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# For each pattern, what may be skipped before a match and the match.  All loops are possessive,
# so a text is read once, whatever it holds.
EMAIL = (f"(?:[^A-Za-z0-9._%+-]++|{_LOCAL}++(?!{_DOMAIN}))*+", f"{_LOCAL}++{_DOMAIN}")
DIGITS = (f"(?:[^0-9+]++|[0-9+](?!{_RUN}{{6}}))*+", f"[0-9+]{_RUN}*+")
IP = (r"(?:[^0-9]++|[0-9]++(?!\.[0-9]++\.[0-9]++\.[0-9]))*+", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = (r"(?:[^0-9]++|[0-9](?![\x20-]?[0-9]))*+", r"[0-9](?:[\x20-]?+[0-9])++")
PHONE = (r"(?:[^+]++|\+(?![0-9][\x20().0-9-]+[0-9]))*+", r"\+[0-9][\x20().0-9-]+[0-9]")
# A quoted or bare run of 20 or more letters and digits with at least one digit, as keys are.
KEY = (r"(?:[^A-Za-z0-9]++|(?![A-Za-z]*+[0-9])[A-Za-z0-9]++|(?![A-Za-z0-9]{20})[A-Za-z0-9]++)*+", "[A-Za-z0-9]++")
# Groups of digits as phone numbers are written in their own country; repetition is bounded, so nothing is read over and over.
_LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}(?:[\x20()./-]{1,2}[0-9]{2,8}){1,5}(?![0-9A-Za-z]|[.-][0-9])"
LOCAL_PHONE = (rf"(?:[^0-9(]++|(?!{_LOCAL_PHONE})[0-9(][0-9]*+)*+", _LOCAL_PHONE)
_IPV6 = "(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])"
IPV6 = (f"(?:[^0-9A-Fa-f:]++|(?!{_IPV6})[0-9A-Fa-f:])*+", _IPV6)
# International bank account numbers, and social security numbers in groups of 3, 2 and 4 digits.
_ACCOUNT = r"(?<![0-9A-Za-z-])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9A-Za-z]|-[0-9])"
ACCOUNT = (rf"(?:[^0-9A-Z]++|(?!{_ACCOUNT})[0-9A-Z]++)*+", _ACCOUNT)
TELLING = r"(?i)(?:key|secret|token|passw(?:or)?d|phone|tel|mobile|call|card|account|iban|ssn|e-?mail|ip)\W{1,12}$"

# Formats that confirm a proposal: (area) number, area-number-number, or a trunk zero and up to three groups.
COMMON_FORMATS = {
    "local_phone": r"^(?:\([0-9]{2,5}\)\x20?[0-9]{3,4}[\x20.-]?[0-9]{3,5}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]{1,4}[\x20/-][0-9]{3,8}(?:[\x20-][0-9]{3,5})?)$",
    "ipv6": "^(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=.*[0-9])(?!.*::.*::)[0-9A-Fa-f:]*::[0-9A-Fa-f:]*)$",
    "account": "^.+$",
}

BLOCK = 64
_SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def find_all(text: Column, pattern: tuple[str, str]) -> Column:
    """All matches from left to right as an array of (start, end, value, before, after).

    Places are in code points; up to 20 characters before a match and the one after it come along.
    Matches are gathered in blocks whose places are known beforehand, since appending copies an array.
    """
    whole = F.lit(f"(?s)({pattern[0]})({pattern[1]}|\\z)")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(0)).alias("all"), F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"))
    none = F.array().cast(f"array<{_SPAN}>")

    def gather(parts: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))

        def over(k: Column, start: Column, step) -> Column:
            return F.aggregate(F.sequence(k * BLOCK, F.least(k * BLOCK + BLOCK, F.size(parts)) - 1), start, lambda found, i: step(found, F.get(parts, i)))

        def step(found: Column, part: Column) -> Column:
            skipped, size = F.length(part["gap"]), F.length(part["all"])
            span = F.struct((found["at"] + skipped).alias("start"), (found["at"] + size).alias("end"), F.substring(part["all"], skipped + 1, size - skipped).alias("value"),
                            F.substring(part["gap"], -20, 20).alias("before"), part["after"].alias("after"))
            return F.struct((found["at"] + size).alias("at"), F.when(size > skipped, F.array_append(found["spans"], span)).otherwise(found["spans"]).alias("spans"))

        sizes = F.transform(blocks, lambda k: over(k, F.lit(0), lambda size, part: size + F.length(part["all"])))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, size: F.array_append(ends, F.element_at(ends, -1) + size))
        return _bound(starts, lambda starts: F.flatten(F.transform(blocks, lambda k: over(
            k, F.struct(F.get(starts, k).alias("at"), none.alias("spans")), step)["spans"])))

    return _bound(parts, lambda p: _bound(F.transform(p, lambda x, i: F.struct(
        x["all"].alias("all"), x["gap"].alias("gap"), F.left(F.coalesce(F.get(p, i + 1)["all"], F.lit("")), F.lit(1)).alias("after"))), gather))


def _within(regions: Column, pattern: tuple[str, str]) -> Column:
    """Matches inside each region, placed in the whole text."""
    return F.flatten(F.transform(regions, lambda r: F.transform(find_all(r["value"], pattern), lambda s: F.struct(
        (r["start"] + s["start"]).alias("start"), (r["start"] + s["end"]).alias("end"), s["value"].alias("value"),
        F.when(s["start"] == F.length(s["before"]), F.concat(r["before"], s["before"])).otherwise(s["before"]).alias("before"),
        F.when(s["after"] == "", r["after"]).otherwise(s["after"]).alias("after")))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _tagged(kind: str) -> Column:
    """Proposals of a kind, each with its features and whether the kind's check or a common format confirms it."""
    rank = (KINDS + MORE_KINDS).index(kind)

    def tag(s: Column) -> Column:
        checked = CHECKS[kind](s["value"]) if kind in CHECKS else F.lit(False)
        usual = s["value"].rlike(COMMON_FORMATS[kind]) if kind in COMMON_FORMATS else F.lit(False)
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), checked.alias("checked"),
                        (checked | usual | s["before"].rlike(TELLING)).cast("int").alias("label"),
                        *[x.cast("double").alias(name) for name, x in _features(s).items()], F.lit(float(rank)).alias("sort"))

    return F.transform(kind, tag)


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``proposed``, all spans that any generator proposes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")

    def where(needed: str, pattern: tuple[str, str]) -> Column:
        return F.when(F.col("text").rlike(needed), find_all(F.col("text"), pattern)).otherwise(none)

    found = with_computed(
        docs.withColumn("text", text), email=where("@", EMAIL), regions=find_all(F.col("text"), DIGITS), key=where("[A-Za-z0-9]{20}", KEY),
        local_phone=where(_LOCAL_PHONE, LOCAL_PHONE), ipv6=where(_IPV6, IPV6), account=where(_ACCOUNT, ACCOUNT))
    found = with_computed(found, **{kind: _within(F.col("regions"), pattern) for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE))})
    # Digits too few or too many for a card or phone number need no verdict.
    likely = {"card": lambda p: p["digits"].between(12, 19), "phone": lambda p: p["digits"].between(7, 15), "local_phone": lambda p: p["digits"].between(7, 12)}
    return with_computed(found, proposed=F.concat(*[F.filter(_tagged(k), likely[k]) if k in likely else _tagged(k) for k in KINDS + MORE_KINDS]))


def _features(span: Column) -> dict[str, Column]:
    """Format of a proposed span and what stands around it; none of the checks' results."""
    value, before = span["value"], span["before"]
    return {
        "size": F.length(value), "digits": F.length(_digits(value)), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "dots": F.length(F.regexp_replace(value, "[^.]", "")), "colons": F.length(F.regexp_replace(value, "[^:]", "")),
        "gaps": F.length(F.regexp_replace(value, "[^ ()-]", "")), "first_group": F.length(F.regexp_extract(value, "^[^0-9]*([0-9]*)", 1)),
        "at_sign": F.contains(value, F.lit("@")).cast("int"), "plus": F.startswith(value, F.lit("+")).cast("int"), "trunk": value.rlike("^[(0]").cast("int"),
        "hex": value.rlike("^[0-9a-fA-F]+$").cast("int"), "quoted": before.rlike("[\"']$").cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("int"), "bounded": span["after"].rlike("^[^A-Za-z0-9]?$").cast("int"),
    }


FEATURES = ["size", "digits", "letters", "dots", "colons", "gaps", "first_group", "at_sign", "plus", "trunk", "hex", "quoted", "assigned", "bounded", "sort"]


def _beside_checked(proposals: DataFrame) -> DataFrame:
    """``proposals`` without unchecked ones that overlap a checked span; spans are compared in order, not in pairs."""
    place = Window.partitionBy("row").orderBy("start", F.desc("checked"))
    reached = F.max(F.when(F.col("checked"), F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    back = Window.partitionBy("row").orderBy(F.desc("start"), "checked")
    ahead = F.min(F.when(F.col("checked"), F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    return (proposals.withColumn("reached", reached).withColumn("ahead", ahead)
            .filter("checked or (coalesce(reached, 0) <= start and coalesce(ahead, end) >= end)").drop("reached", "ahead"))


def _likeliest(accepted: DataFrame) -> DataFrame:
    """Of accepted spans that overlap their neighbour, the more probable one, or the longer, or the first."""
    place = Window.partitionBy("row").orderBy("start", "rank")
    strength = F.struct("probability", (F.col("end") - F.col("start")).alias("size"), (-F.col("start")).alias("start"), (-F.col("rank")).alias("rank"))
    rows = accepted.withColumn("strength", strength)
    rows = rows.select("*", F.lag(F.struct("end", "strength")).over(place).alias("last"), F.lead(F.struct("start", "strength")).over(place).alias("next"))
    beaten = ((F.col("last.end") > F.col("start")) & (F.col("last.strength") > F.col("strength"))
              | (F.col("next.start") < F.col("end")) & (F.col("next.strength") > F.col("strength")))
    return rows.filter(~F.coalesce(beaten, F.lit(False)))


def _accepted(proposals: DataFrame) -> DataFrame | None:
    """Proposals with a column ``probability``, cut off where precision on unseen rows holds.

    Two thirds of all proposals teach the trees and the others set the cut-off.  Proposals with equal
    features are one row that weighs as much as they are many, so the trees read few rows.
    """
    unseen = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(3)) == 0
    known = materialize(proposals.groupBy(*FEATURES, "label", unseen.alias("unseen")).agg(F.count("*").cast("double").alias("n")))
    train = known.filter("not unseen")
    if train.select("label").distinct().count() < 2:
        return None
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="n").fit(assemble.transform(train))

    def score(rows: DataFrame) -> DataFrame:
        return model.transform(assemble.transform(rows)).withColumn("probability", vector_to_array("probability")[1])

    # Precision at each of 100 cut-offs.
    bins = (score(known.filter("unseen")).groupBy(F.floor(F.col("probability") * 100).alias("bin"))
            .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("bin")).collect())
    right = n = 0
    cut = None
    for b in bins:
        right, n = right + b["right"], n + b["n"]
        if right >= MIN_PRECISION * n:
            cut = b["bin"] / 100
    return None if cut is None else score(proposals).filter(F.col("probability") >= cut)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of checked spans of each kind, ``base_spans`` and ``spans``.

    Spans are written kind:start:end, in code points with the end exclusive, by start and then kind.
    ``spans`` adds the proposals that the trees accept and that overlap no checked span.  A null
    text counts as empty.  Repeated rows are each returned; other columns are ignored.
    """
    slim = lambda spans: F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "kind", "end")]))
    rows = materialize(proposed_spans(docs.select(F.col("doc_id").cast("bigint"), "text"))
                       .select("doc_id", F.monotonically_increasing_id().alias("row"),
                               F.array_sort(slim(F.filter("proposed", lambda p: p["checked"]))).alias("base"), "proposed"))
    accepted = _accepted(materialize(_beside_checked(rows.select("row", F.inline("proposed")))))
    rows = rows.drop("proposed")
    if accepted is None:
        rows = rows.withColumn("added", F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))
    else:
        added = (_likeliest(accepted.filter(~F.col("checked"))).groupBy(F.col("row").alias("of"))
                 .agg(F.collect_list(F.struct("start", "rank", "kind", "end")).alias("added")))
        rows = rows.join(added, F.col("row") == F.col("of"), "left")
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array())))
    return rows.select("doc_id", *map(_count, KINDS),
                       _written(F.col("base")).alias("base_spans"), _written(every).alias("spans"))
