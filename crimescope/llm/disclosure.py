"""Personal data in texts, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by their
form.  Each of their values is a protected entity.  A word near one can reveal it
as well: a name that hardly occurs but beside one phone number tells whose phone
that is.  How much a word t tells about an entity e follows from how often they
meet in the corpus: their pointwise mutual information, log p(e|t) / p(e), as a
share of all information about the entity, -log p(e).  A word that always stands
beside the entity tells all of it (1), an unrelated one nothing (0).

Words that tell more than ``GENERALISE`` are replaced by a general word, those
over ``REMOVE`` are taken out.  Only words that meet an entity in ``CONTEXTS``
different passages are judged; repeated copies of a passage count as one here.
Every occurrence of such a word is reported, in whichever text it stands.

All steps are built-in functions.  Null texts count as empty, equal rows get equal
answers, and an empty table gives an empty result.  Positions are code points.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.files import settle
from crimescope.session import new_work_dir

GENERALISE, REMOVE, CONTEXTS = 0.95, 0.99, 3
#: Characters on either side of an entity in which words count as near it.
NEAR = 100

# A run that failed from its start would fail from inside it as well, so inner starts are passed over.
# What stands before a match is checked after its first character, which most places fail at less cost.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A word of letters that is no part of an address, a name with digits or a compound.
_APART = r"(?<![\p{L}\p{M}\p{N}@._%+-])", r"(?![\p{L}\p{M}\p{N}@]|[._%+-]++[\p{L}\p{N}])"
WORD = r"\p{L}(?<![\p{L}\p{M}\p{N}@._%+-]\p{L})[\p{L}\p{M}]++" + _APART[1]
#: A text without this character has no match of the kind.
NEEDED = {"email": "@"}

#: Slots in which words are looked up before they are compared, 64 to a number.  Plans hold
#: them all, and the driver keeps plans as text, so there can't be many more.
SLOTS = 1 << 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double, less 9 if over 9."""

    def counted(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1))
        return F.when(i % 2 == 0, F.translate(digit, "123456789", "246813579")).otherwise(digit).cast("int")

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), counted), F.lit(0), lambda a, b: a + b) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _running(sizes: Column, block: int = 256) -> Column:
    """Running totals of an array of whole numbers.

    Arrays grow by being copied, so totals are made block by block."""

    def grown(totals: Column, size: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + size))

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(block))
    sums = F.transform(starts, lambda at: F.aggregate(F.slice(sizes, at, block), F.lit(0), lambda a, b: a + b))
    before = F.aggregate(sums, F.array(F.lit(0)), grown)
    totals = F.transform(starts, lambda at, i: F.slice(F.aggregate(F.slice(sizes, at, block), F.array(F.get(before, i)), grown), 2, block))
    return F.flatten(totals)


def _locate(rows: DataFrame, pattern: Column, into: str, valid: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with all valid matches of ``pattern`` (null: none) in their ``text``: value, start, end and the text ``near`` each."""
    gap = F.split("text", pattern, -1)
    rows = rows.withColumn("found", F.regexp_extract_all("text", pattern, F.lit(0)))
    rows = rows.withColumn("gaps", F.when(F.size("found") > 0, gap))
    sizes = F.zip_with("found", F.slice("gaps", 1, F.size("found")), lambda value, before: F.char_length(value) + F.char_length(before))
    rows = rows.withColumn("sizes", F.when(F.size("found") > 0, sizes))
    rows = rows.withColumn("ends", F.when(F.size("found") > 0, _running(F.col("sizes"))))

    def match(value: Column, i: Column) -> Column:
        before, after, end = F.get("gaps", i), F.get("gaps", i + 1), F.get("ends", i)
        # Words cut in two at the edges don't count.
        head = F.when(F.char_length(before) > NEAR, F.regexp_replace(F.right(before, F.lit(NEAR)), r"^\S+", "")).otherwise(before)
        tail = F.when(F.char_length(after) > NEAR, F.regexp_replace(F.left(after, F.lit(NEAR)), r"\S+$", "")).otherwise(after)
        return F.struct(value.alias("value"), (end - F.char_length(value)).alias("start"), end.alias("end"), F.concat_ws(" ", head, tail).alias("near"))

    matches = F.filter(F.transform("found", match), lambda m: valid(m["value"]))
    return rows.withColumn(into, F.coalesce(matches, F.array())).drop("found", "gaps", "sizes", "ends")


def find_forms(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column ``text``) and a column for each kind with the matches in it."""
    for kind, pattern in PATTERNS.items():
        searched = F.when(F.contains("text", F.lit(NEEDED[kind])), F.lit(pattern)) if kind in NEEDED else F.lit(pattern)
        rows = _locate(rows, searched, kind, CHECKS[kind])
    return rows


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def _sieve(terms: DataFrame) -> Callable[..., Column]:
    """Picks from an array of words all that are in ``terms``, and few others; its size doesn't depend on theirs.

    ``terms`` are in lower case; ``lower`` says that the words are as well."""
    slot = _slot(F.col("term"))
    bits = terms.groupBy(F.shiftright(slot, 6).alias("number")).agg(F.bit_or(F.expr("shiftleft(1L, pmod(xxhash64(term), 64))")).alias("bits"))
    numbers = dict(bits.collect())
    held = F.lit([numbers.get(i, 0) for i in range(SLOTS // 64)]).cast("array<long>")

    def pick(words: Column, lower: bool = False) -> Column:
        # Pairs keep a word's slot, so that it is worked out once.
        pairs = F.transform(words, lambda word: F.struct(word.alias("word"), _slot(word if lower else F.lower(word)).alias("slot")))
        return F.filter(pairs, lambda p: F.getbit(F.get(held, F.shiftright(p["slot"], 6)), p["slot"].bitwiseAND(F.lit(63))) == 1)["word"]

    return pick


def revealing_words(texts: DataFrame, entities: DataFrame, length: int, folder: str) -> DataFrame:
    """Words that give away an entity: ``term`` in lower case, and ``told``, the largest share of an entity's information.

    ``texts`` has a column ``text``, ``length`` characters in all; ``entities`` has an
    ``entity`` and the text ``near`` it for each occurrence."""
    near = entities.select("entity", F.array_distinct(_words(F.lower("near"))).alias("terms"))
    # The least hash of a passage's words stands for it, so that near copies mostly count as one passage.
    passage = F.array_min(F.transform("terms", lambda word: F.xxhash64(word)))
    met = near.select("entity", passage.alias("passage"), F.explode("terms").alias("term")).groupBy("entity", "term", "passage").count()
    met = met.groupBy("entity", "term").agg(F.sum("count").alias("together"), F.count("*").alias("passages"))
    met = settle(met.where(F.col("passages") >= CONTEXTS), f"{folder}/met")
    likely = _sieve(met)(_words(F.lower("text")), lower=True)
    counts = texts.select(F.explode(likely).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    times = entities.groupBy("entity").agg(F.count("*").alias("times"))
    information = -F.log(F.col("times") / F.lit(float(length)))
    told = 1 + F.log(F.least(F.col("together") / F.col("n"), F.lit(1.0))) / information
    shares = met.join(times, "entity").join(counts, "term").groupBy("term").agg(F.max(told).alias("told"))
    return settle(shares.where(F.col("told") > GENERALISE), f"{folder}/terms")


def _any_of(words: Column) -> Column:
    """A pattern for any of these words, standing by itself."""
    return F.concat(F.lit(_APART[0] + "(?:"), F.array_join(words, "|"), F.lit(")" + _APART[1]))


def find(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` its ``key``, a ``print`` of its text, and the matches of each kind and of revealing
    words (``term``), as arrays of structs with value, start and end.  Stages are stored under ``folder``."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(content).alias("print"), content.alias("text"))
    forms = settle(find_forms(rows).withColumn("length", F.char_length("text")).drop("text"), f"{folder}/forms")
    entities = forms.select(F.explode(F.concat(*[_entities(kind) for kind in PATTERNS])).alias("e")).select("e.*")
    terms = revealing_words(rows, entities, forms.agg(F.sum("length")).first()[0] or 1, folder)

    likely = rows.withColumn("words", F.array_distinct(_sieve(terms)(_words(F.col("text"))))).where(F.size("words") > 0)
    spans = _locate(likely.withColumn("pattern", _any_of(F.col("words"))), F.col("pattern"), "spans", lambda value: F.lit(True))
    # A plain explode would add a filter on the spans, which repeats the whole search for every match.
    spans = spans.select("key", "print", F.explode_outer("spans").alias("m")).where("m IS NOT NULL").withColumn("term", F.lower("m.value")).join(terms, "term")
    # Rows with equal keys and texts have the same words, so these are kept once.
    found = spans.groupBy("key", "print").agg(F.collect_set(F.struct("m.value", "m.start", "m.end", "told")).alias("term"))
    return forms.join(found, ["key", "print"], "left").withColumn("term", F.coalesce("term", F.array()))


def _entities(kind: str) -> Column:
    """The matches of a kind as entities, which are the same however they are written."""

    def entity(match: Column) -> Column:
        value = F.lower(match["value"]) if kind in ("email", "ip") else _digits(match["value"])
        return F.struct(F.concat(F.lit(f"{kind}:"), value).alias("entity"), match["near"].alias("near"))

    return F.transform(kind, entity)


def sanitise(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``, and revealing words by ``[word]`` or nothing."""
    found = find(docs, folder, key, text).groupBy("key", "print").agg(F.first("term").alias("term"))

    def words(told: Callable[[Column], Column]) -> Column:
        return F.array_distinct(F.transform(F.filter("term", lambda m: told(m["told"])), lambda m: m["value"]))

    gone, general = words(lambda told: told > REMOVE), words(lambda told: told <= REMOVE)
    found = found.where(F.size("term") > 0).select("key", "print", gone.alias("gone"), general.alias("general"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = rows.withColumn("print", F.xxhash64(F.coalesce("text", F.lit("")))).join(found, ["key", "print"], "left")
    for name, instead in {"gone": "", "general": "[word]"}.items():
        rows = rows.withColumn("text", F.when(F.size(name) > 0, F.regexp_replace("text", _any_of(F.col(name)), F.lit(instead))).otherwise(F.col("text")))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        masked = F.array_join(F.flatten(F.zip_with(F.split("text", pattern, -1), "found", _masked(kind))), "")
        rows = rows.withColumn("text", F.when(F.size("found") > 0, masked).otherwise(F.col("text")))
    return rows.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _masked(kind: str) -> Callable[[Column, Column], Column]:
    """The text before a match, and the kind in its place if it is valid."""
    return lambda before, value: F.array(before, F.coalesce(F.when(CHECKS[kind](value), f"[{kind}]").otherwise(value), F.lit("")))


def _listed(kind: str) -> Column:
    return F.transform(F.array_sort(F.transform(kind, lambda m: F.struct(m["start"], m["end"]))), lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where it and the words that reveal it stand."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "disclosure"))
    forms = [_listed(kind) for kind in PATTERNS]
    return found.select(
        F.col("key").alias("doc_id"),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.concat_ws(",", *forms), 256).alias("base_sha256"),
        F.concat_ws(",", *forms, _listed("term")).alias("spans"),
    )
