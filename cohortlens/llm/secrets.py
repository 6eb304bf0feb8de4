"""Find credentials in texts: known formats, and strings that look randomly drawn.

Three formats are always reported: values assigned to a name like ``password``, access key
ids, and long hexadecimal strings. Other long strings are judged by two kinds of first-order
Markov models of characters. One is trained on random strings, drawn for the purpose from each
alphabet that keys are written in. The other is trained on ordinary strings: all words and
identifiers of usual length in the texts, and common parts of identifiers. A string counts
as a secret if its average log-likelihood ratio per character is high enough.

Everything is built-in Spark expressions. The character pair counts cover every document,
but there are at most as many as pairs of characters, so the models travel as a literal array.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.spans import add_spans, keep_apart, of_kind, replace_spans
from cohortlens.session import stored

ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
#: Shortest value of an assignment that counts.
LEAST_VALUE = 12
#: Strings that the character models judge, if they have a letter.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: The characters of such strings.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: What keys are written in, smallest first; a string is judged by the first that has all its characters.
KEY_ALPHABETS = {
    "[0-9a-f]": "0123456789abcdef",
    "[0-9A-F]": "0123456789ABCDEF",
    "[A-Z2-7]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "[0-9a-z]": "0123456789abcdefghijklmnopqrstuvwxyz",
    "[0-9A-Z]": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[A-Za-z0-9+/_-]": ALPHABET,
}
#: How many random strings of which length are drawn from each alphabet for training.
DRAWN, DRAWN_LENGTH = 10_000, 40
#: Common parts of identifiers, so that the ordinary model also holds for small tables.
PARTS = """
about access account action active add address admin all amount and app archive array article
async auth available back base before block body buffer build button by cache call card case
change channel check child class click client close code color column comment common component
config connect content context control copy core count create current data date day default
delete description detail device dialog dir disable display document domain down download edit
element email enable end entry error event example exception export extension factory failed
feature field file filter find first flag folder for form format from function get global group
handler has hash header height help history home host html icon image import in index info init
input insert instance interface internal invalid is item job json key label language last layout
length level library light line link list load local location lock log login main manager map
mark match max media member menu message method min missing mobile mode model module month move
name native network new next no node not notification null number object of off old on open
operation option order output owner package page panel parameter parent parse password path
payment permission phone player point policy position post prefix preview previous price private
process product profile project property provider public query queue quick range read record
reference register release remove render report request require reset resource response result
return right role root row rule run sample save schedule schema scope screen script search
section security select send sequence server service session set setting shared show simple size
sort source space stack start state static status step stop storage store stream string style
sub submit success summary support switch system table tag target task template test text theme
thread time title to token tool top total track transaction transfer tree trigger type undefined
under unique unit unknown up update upload url use user util valid value variable version video
view visible warning web week widget width window with work write year
"""
#: Each counts as much as this many words of the texts.
PART_WEIGHT = 100
#: Log-likelihood ratio from which a string is a secret. Set on keys drawn from each alphabet and
#: on program identifiers and web paths, none of which the models had seen.
THRESHOLD = 0.8


def _word_pairs(docs: DataFrame) -> Counter[str]:
    """In how many distinct words each two neighbouring characters stand.

    Blanks stand for the start and the end of a word. Words are shorter than the strings to be
    judged, and what the known formats match is left out.
    """
    plain = F.regexp_replace("text", "|".join((ASSIGN, ACCESS, HEX)), " ")
    words = docs.select(F.explode(F.array_distinct(F.split(plain, "[^A-Za-z0-9+/_-]+"))).alias("word"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(2)))
    counts = words.where(F.length("word").between(1, 19)).distinct().select(
        F.explode(pairs).alias("pair")).groupBy("pair").count()
    return Counter({r["pair"]: r["count"] for r in counts.collect()})  # at most 67 ** 2 rows


def ordinary_costs(pairs: Counter[str]) -> list[float]:
    """Negative log-likelihood of each step between two characters in ordinary identifiers.

    ``pairs`` counts pairs in words, with blanks around each. Identifiers join words by a sign,
    by a capital or by nothing, equally often; they are written as they are, capitalised or in
    capitals. Steps are smoothed by one count each. The order is that of ``ALPHABET``, twice.
    """
    parts = Counter(f" {word} "[i:i + 2] for word in PARTS.split() for i in range(len(word) + 1))
    pairs = pairs + Counter({pair: n * PART_WEIGHT for pair, n in parts.items()})
    starts = {p[1]: n for p, n in pairs.items() if p[0] == " "}
    ends = {p[0]: n for p, n in pairs.items() if p[1] == " "}
    steps = Counter({p: float(n) for p, n in pairs.items() if " " not in p})
    words, share = sum(starts.values()), 1 / 5
    for sign in "_-/":
        steps.update({last + sign: n * share for last, n in ends.items()})
        steps.update({sign + first: n * share for first, n in starts.items()})
    for last, n in ends.items():
        for first, m in starts.items():
            steps[last + first] += n * m / words * share
            steps[last + first.upper()] += n * m / words * share
    written: Counter[str] = Counter()
    for pair, n in steps.items():
        for form in {pair, pair[0].upper() + pair[1], pair.upper()}:
            written[form] += n
    leaving: Counter[str] = Counter()
    for pair, n in written.items():
        leaving[pair[0]] += n
    return [round(math.log((leaving[a] + len(ALPHABET)) / (written[a + b] + 1)), 4)
            for a in ALPHABET for b in ALPHABET]


def draw_keys(spark: SparkSession, number: int = DRAWN, seed: int = 0) -> DataFrame:
    """``number`` random strings from each key alphabet: its place as ``alphabet``, and ``key``."""
    alphabets = F.lit(list(KEY_ALPHABETS.values()))
    drawn = spark.range(number).select("id", F.posexplode(alphabets).alias("alphabet", "characters"))
    place = lambda i: F.pmod(F.xxhash64(F.lit(seed), "id", "alphabet", i), F.length("characters")).cast("int")
    return drawn.select("alphabet", F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(DRAWN_LENGTH)),
        lambda i: F.substr("characters", place(i) + 1, F.lit(1))), "").alias("key"))


def random_costs(keys: DataFrame) -> list[list[float]]:
    """Per key alphabet the negative log-likelihood of each step in random strings.

    Steps are smoothed by one count for each pair within the alphabet. The order is that of
    ``ALPHABET``, twice.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("key") - 1), lambda i: F.substr("key", i, F.lit(2)))
    counts = {(r["alphabet"], r["pair"]): r["count"] for r in keys.select(
        "alphabet", F.explode(pairs).alias("pair")).groupBy("alphabet", "pair").count()
        .collect()}  # at most 67 ** 2 rows an alphabet
    leaving: Counter[tuple[int, str]] = Counter()
    for (alphabet, pair), n in counts.items():
        leaving[alphabet, pair[0]] += n
    return [[math.log((leaving[k, a] + len(characters)) / (counts.get((k, a + b), 0) + 1))
             for a in ALPHABET for b in ALPHABET] for k, characters in enumerate(KEY_ALPHABETS.values())]


def log_ratio(token: Column, ordinary: list[float], random: list[list[float]]) -> Column:
    """Log-likelihood ratio per step, random over ordinary, of a string of ``ALPHABET``."""
    ratios = [f"{usual - drawn:.4f}" for costs in random for usual, drawn in zip(ordinary, costs)]
    table = F.split(F.lit(" ".join(ratios)), " ").cast("array<double>")
    smallest = F.coalesce(*[F.when(token.rlike(f"^{characters}+$"), k * len(ALPHABET) ** 2)
                            for k, characters in enumerate(KEY_ALPHABETS)])
    place = lambda character: F.position(character, F.lit(ALPHABET)) - 1
    step = lambda state, character: F.get(
        table, state["model"] + state["last"] * len(ALPHABET) + place(character))
    total = F.aggregate(
        F.split(token, ""),
        F.struct(smallest.alias("model"), F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total")),
        lambda state, character: F.struct(
            state["model"].alias("model"), place(character).alias("last"),
            (state["total"] + F.coalesce(step(state, character), F.lit(0.0))).alias("total")),
        lambda state: state["total"])
    return total / (F.length(token) - 1)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 threshold: float = THRESHOLD, carried: tuple[str, ...] = ()) -> DataFrame:
    """Spans of secrets in each whole text.

    Returns ``doc_id``, ``base`` (spans of the known formats) and ``added`` (strings that the
    character models report), arrays of ``start, order, end, kind, match`` with positions in code
    points, end exclusive, sorted by start and then kind. Null and empty texts have no spans.
    Rows keep their number, repeated ids included. Of the other columns those named in
    ``carried`` go along as the struct ``row``.
    """
    row = F.struct(*carried) if carried else F.lit(None).cast("string")
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        row.alias("row"))
    for kind, pattern in KINDS.items():
        found = add_spans(found, "text", kind, pattern)
    found = add_spans(found, "text", "token", TOKEN)
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 2)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= LEAST_VALUE))
    base = F.array_sort(F.concat(*[of_kind(F.col(k), k, i) for i, k in enumerate(KINDS)]))
    found = found.withColumn("base", base).withColumn(
        "open", F.filter("token", lambda s: s["match"].rlike("[A-Za-z]")))
    found = stored(keep_apart(found, "open", "base").select("doc_id", "row", "base", "open"),
                   "secret-candidates")
    ordinary = ordinary_costs(_word_pairs(docs.select(F.col(text).alias("text"))))
    random = random_costs(draw_keys(docs.sparkSession))
    added = F.filter("open", lambda s: log_ratio(s["match"], ordinary, random) >= threshold)
    found = found.select("doc_id", "base", of_kind(added, "random", len(KINDS)).alias("added"), "row")
    return found if carried else found.drop("row")


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """Replace each secret in the texts by ``mask``; all columns and rows stay.

    Secrets that overlap share one mask. Null texts stay null.
    """
    found = find_secrets(docs, doc_id, text, carried=tuple(docs.columns))
    found = replace_spans(found, F.col("row")[text], F.concat("base", "added"), mask, "_masked")
    return found.select(*[F.col("_masked").alias(c) if c == text else F.col("row")[c].alias(c)
                          for c in docs.columns])
