"""Personal data in texts: fixed patterns, and further candidates judged by gradient-boosted trees.

Four patterns with checks find e-mail addresses, IP addresses, card and phone numbers; what they find always counts.  A wider
generator proposes every span that looks remotely like such data.  Boosted trees learn how real data looks in its format and
context: from what the patterns confirm, written as people write it where no pattern finds it, and from what is really
something else, such as dates and prices.  They judge every proposal outside the patterns' spans; a threshold calibrated
on all known cases that the trees haven't seen selects which are added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize

#: The patterns, in the order in which spans are listed.  Possessive quantifiers and the look-behind keep them linear in the text;
#: they match what the plain forms match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looks remotely like personal data: number groups, and addresses written out to escape scrapers.
CANDIDATE = r"\+?[0-9(][0-9()\x20./-]{5,}[0-9]|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+"
#: Characters before a candidate that count as its context.
CONTEXT = 24
#: Candidates that are something else: dates and spans of years, decimals, dotted numbers that are no IP address, names at a host
#: without domain.
OTHERWISE = "|".join([
    r"^(?:1[0-9]|20)[0-9]{2}([-./]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?:\x20[0-9]{1,2})?$",
    r"^(?:0?[1-9]|[12][0-9]|3[01])([-./])(?:0?[1-9]|[12][0-9]|3[01])\2(?:(?:1[0-9]|20)?[0-9]{2})(?:\x20[0-9]{1,2})?$",
    r"^(?:1[0-9]|20)[0-9]{2}\x20?[-/]\x20?(?:1[0-9]|20)[0-9]{2}$",
    r"^[0-9]+\.[0-9]{1,2}$", r"^[0-9]+(?:\.[0-9]+){3,}$", r"@\x20?[A-Za-z0-9-]+$",
])
#: Written like a card number.
CARD_FORM = r"^[0-9]{13,19}$|^[0-9]{4}([\x20./-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})*$"
#: The trees learn from at most so many different candidates, chosen by a hash of their text.
TRAINING_CANDIDATES = 20_000
#: Share of right ones that a threshold must reach on candidates not used for training.
PRECISION = 0.99


def digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits' check sum is right: every second digit from the right is doubled, less 9 above 9."""
    places = F.split(F.reverse(number), "")
    numbers = F.transform(places, lambda d: d.try_cast("int"))
    value = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(value, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: F.forall(F.split(s, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda s: F.length(digits(s)).between(13, 19) & luhn(digits(s)),
    "phone": lambda s: F.length(digits(s)).between(9, 15),
}


def spans(text: Column, pattern: str, valid) -> Column:
    """Array of (start, end) in code points of the pattern's matches that are valid; ends are exclusive.

    The lengths of the texts between the matches and of the matches before give a match's start.
    """
    total = lambda lengths, n: F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda x, y: x + y)

    def placed(m: Column) -> Column:
        """Reads the arrays through ``m``, so that the text is matched once, not once per span."""
        good = F.filter(F.transform(m["found"], lambda s, i: F.struct(i.alias("i"), s.alias("s"))), lambda x: valid(x["s"]))

        def place(x: Column) -> Column:
            start = total(m["between"], x["i"] + 1) + total(m["lengths"], x["i"])
            return F.struct(start.alias("start"), (start + F.length(x["s"])).alias("end"))

        return F.transform(good, place)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    with_lengths = F.transform(F.array(found), lambda f: F.struct(f.alias("found"), F.transform(f, F.length).alias("lengths"), between.alias("between")))
    return F.flatten(F.transform(with_lengths, placed))


def refuted(found: Column, before: Column, glued: Column) -> Column:
    """Whether a candidate that no pattern confirms is certainly something else.

    Its check sum, length or form tells, or what stands before it, or that it is a number inside a longer word (``glued``).
    """
    n = F.length(digits(found))
    return (
        found.rlike(OTHERWISE) | (glued & found.rlike("^[0-9]")) | (n > 19) | (found.startswith("+") & ~n.between(9, 15)) | (found.rlike(CARD_FORM) & ~luhn(digits(found)))
        | (found.rlike(r"^[0-9.]+$") & before.rlike(r"(?i)(?:\bv|version|release)[\x20.:]*$")) | before.rlike(r"(?i)(?:[$€£¥]|\b(?:usd|eur|gbp))\x20?$")
    )


def disguised(found: Column) -> Column:
    """A confirmed span in a form that the patterns miss, so that the trees can't rely on what the patterns look for.

    Phone numbers lose their plus sign and some the country code or brackets, card numbers get points, addresses are written out.
    A hash of the span chooses.  IP addresses give null: without their points nothing tells them from other numbers.
    """
    some = lambda bit: F.hash(found).bitwiseAND(1 << bit) != 0
    at = F.regexp_replace(found, "@", " [at] ")
    address = F.when(some(0), F.regexp_replace(at, r"\.(?=[^.]*$)", " [dot] ")).otherwise(at)
    number = F.when(some(0), F.regexp_replace(found, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")).otherwise(F.regexp_replace(found, r"^\+", ""))
    phone = F.when(some(1), F.regexp_replace(F.regexp_replace(number, "[()]", ""), r"[\x20.]+", "-")).otherwise(number)
    card = F.when(some(0), F.regexp_replace(digits(found), "([0-9]{4})(?=[0-9])", "$1.")).otherwise(digits(found))
    return F.when(found.contains("@"), address).when(found.startswith("+"), phone).when(~found.contains("."), card)


def with_features(candidates: DataFrame) -> tuple[DataFrame, list[str]]:
    """Format and context of each candidate (found, before, glued) as numbers."""
    s, before = F.col("found"), F.lower("before")
    features = {
        "f_length": F.length(s), "f_digits": F.length(digits(s)), "f_letters": F.length(F.regexp_replace(s, "[^A-Za-z]", "")),
        "f_points": F.length(F.regexp_replace(s, "[^.]", "")), "f_dashes": F.length(F.regexp_replace(s, "[^-]", "")),
        "f_blanks": F.length(F.regexp_replace(s, "[^ ]", "")), "f_groups": F.size(F.split(s, "[^0-9A-Za-z]+")),
        "f_at": s.rlike(r"@|[(\[]at[)\]]").cast("int"), "f_plus": s.startswith("+").cast("int"), "f_check": luhn(digits(s)).cast("int"),
        "f_call": before.rlike("call|phone|tel|fax|mobile").cast("int"), "f_mail": before.rlike("mail|contact|write").cast("int"),
        "f_card": before.rlike("card|visa|pay").cast("int"), "f_glued": F.col("glued").cast("int"),
    }
    return candidates.withColumns({k: v.cast("double") for k, v in features.items()}), list(features)


def added_spans(candidates: DataFrame) -> DataFrame:
    """(row, start, end) of the open candidates that the boosted trees select.

    ``candidates`` has row, start, end, found, before, glued and known: 1 where a pattern confirms the span, 0 where it is refuted, null
    where neither is certain.  All but the confirmed ones are judged.  Equal known cases are learned from once, and count in
    the calibration as often as they occur.  Without examples of both kinds, or where no threshold is precise enough,
    nothing is added.
    """
    cases = (
        candidates.where("known is not null").withColumn("found", F.when(F.col("known") == 1, disguised(F.col("found"))).otherwise(F.col("found")))
        .where("found is not null").groupBy("found", "before", "glued", "known").agg(F.count(F.lit(1)).alias("times"))
    )
    full, names = with_features(cases)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    apart, order = F.pmod(F.hash("found"), F.lit(4)) == 0, F.xxhash64("found", "before", "glued", "known")
    ready = materialize(assembler.transform(full).select("known", "times", "features", apart.alias("apart"), order.alias("order")))
    last = ready.where("not apart").select("order").orderBy("order").limit(TRAINING_CANDIDATES).agg(F.max("order")).first()[0]
    none = candidates.select("row", "start", "end").where(F.lit(False))
    if last is None:
        return none
    learned = ~F.col("apart") & (F.col("order") <= last)
    fit = ready.where(learned)
    if fit.select("known").distinct().count() < 2:
        return none
    model = GBTClassifier(labelCol="known", featuresCol="features", maxIter=8, maxDepth=3, seed=3).fit(fit)
    chance = vector_to_array("probability")[1]
    right = F.sum(F.col("known") * F.col("times")).alias("right")
    steps = model.transform(ready.where(~learned)).groupBy(F.floor(chance * 50).alias("step")).agg(F.sum("times").alias("n"), right).collect()
    level, n, right = None, 0, 0
    for r in sorted(steps, key=lambda r: -r["step"]):
        n, right = n + r["n"], right + r["right"]
        if right >= PRECISION * n:
            level = r["step"] / 50
    if level is None:
        return none
    judged = assembler.transform(with_features(candidates.where("known is null or known = 0"))[0])
    return model.transform(judged).where(chance >= max(level, 0.5)).select("row", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in the whole text of every row.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns per row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    patterns' spans) and spans.  Spans are listed as kind:start:end in code points, the end exclusive, by kind and start,
    joined by commas.  Spans that the trees add have the kind ``other``, come last and never overlap a pattern's.
    Null and empty texts have none.  Repeated rows each get their own result.
    """
    text = F.col("text")
    hint = {"email": text.contains("@"), "ip": text.rlike("[0-9][.][0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    none = F.array().cast("array<struct<start:int,end:int>>")
    kinds = {k: F.when(hint[k], spans(text, p, VALID[k])).otherwise(none).alias(k) for k, p in PATTERNS.items()}
    wide = F.when(text.rlike("[0-9]|@|[(\\[]at[)\\]]"), spans(text, CANDIDATE, lambda s: F.lit(True))).otherwise(none)
    rows = docs.select("doc_id", whole_text().alias("text")).select("doc_id", "text", *kinds.values(), wide.alias("wide"))
    open_spans = F.transform("wide", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("found"),
        F.substring(text, F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        (F.substring(text, s["start"], F.least(s["start"], F.lit(1))).rlike(r"^\p{L}|^[0-9]") | F.substring(text, s["end"] + 1, F.lit(1)).rlike(r"^\p{L}|^[0-9]")).alias("glued"),
    ))
    rows = materialize(rows.select("doc_id", *PATTERNS, open_spans.alias("wide")).withColumn("row", F.monotonically_increasing_id()))

    base = F.concat(*PATTERNS)
    each = rows.where(F.size("wide") > 0).select("row", base.alias("base"), F.explode("wide").alias("w")).select("row", "base", "w.*")
    same = F.exists("base", lambda b: (b["start"] == F.col("start")) & (b["end"] == F.col("end")))
    touch = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    known = F.when(same, 1.0).when(touch, F.lit(None)).when(refuted(F.col("found"), F.col("before"), F.col("glued")), 0.0)
    candidates = each.withColumn("known", known).where(~touch | same).drop("base")
    added = added_spans(candidates).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("other"))

    listed = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    found = rows.drop("wide").join(added, "row", "left").withColumn("other", F.coalesce("other", none))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(F.concat(*map(listed, PATTERNS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(listed, [*PATTERNS, "other"])), ",").alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_documents(spark, data_dir))
