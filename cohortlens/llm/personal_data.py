"""Find personal data in texts: strict formats, and weaker candidates that labelers vote on.

E-mail and IP addresses, card and phone numbers in their strict formats are always
reported. Other candidates (national phone numbers, spelled-out e-mail addresses,
identity numbers, account numbers) are judged by weak supervision. Labelers of three
kinds vote on each candidate:

* regular expressions: the candidate has the full shape of its kind;
* gazetteers: a mail provider's or country's known part occurs in it;
* context: the words just before it announce, or deny, personal data.

Expectation-maximisation estimates how reliable each labeler is and how likely each
pattern of votes means personal data, without any labelled text. Strict matches have no say in
this: they are personal data whatever their context, and would vouch for any candidate. A
logistic classifier over the votes, fitted to these probabilities, decides.

Everything is built-in Spark expressions. There are at most ``2 ** labelers`` patterns of
votes, and only their counts reach the driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spans import add_spans, blocks, cut, keep_apart, of_kind
from cohortlens.session import stored

#: Strict formats. Matches of each are maximal runs, so the look-behinds only save the
#: search from starting anew at every character of a long run.
MAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
        r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: 16 to 19 digits, single blanks or hyphens between them, with no further digit joined on.
CARD = (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])")
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
STRICT = {"email": MAIL, "ip": IP, "card": CARD, "phone": PHONE}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Weaker candidates, each with its full shape.
WEAK = {
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}"
              r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{2,63}){1,4}"),
    "identity": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![0-9A-Za-z])",
}
#: Gazetteers: usual ends of mail domains, and countries whose account numbers start so.
ENDINGS = "com|org|net|edu|gov|io|de|fr|es|it|nl|uk|eu"
COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
#: Words that announce personal data, and words that announce other numbers.
ANNOUNCE = r"(?i)(phone|tel|call|mobile|fax|mail|contact|reach|card|ssn|social|iban|account|name)"
DENY = r"(?i)(order|version|invoice|part|model|serial|isbn|item|ref|page)"
CONTEXT = 24
#: Labelers, and how often each is taken to vote for personal data and for other candidates before
#: any are seen. All candidates have nearly the right shape, so that says little; context says most.
LABELERS = {"shape": (0.95, 0.8), "gazetteer": (0.9, 0.6), "announced": (0.6, 0.1), "not_denied": (0.9, 0.4)}
#: These assumptions weigh twice as much as all candidates, and as this many at least.
LEAST_WEIGHT = 20
PATTERNS = ["".join(p) for p in product("01", repeat=len(LABELERS))]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(match))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.element_at(
            F.when(i % 2 == 0, F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))))
            .otherwise(F.array(*map(F.lit, range(10)))),
            F.substr(digits, i, F.lit(1)).cast("int") + 1))
    return total % 10 == 0


#: What a match of a strict format must meet besides.
HOLDS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"),
    "card": _luhn,
    "phone": lambda m: F.length(_digits(m)).between(8, 15),
}


def _votes(span: Column) -> Column:
    """One character per labeler, 1 for personal data."""
    match, kind = span["match"], span["kind"]
    before = cut(F.col("text_blocks"), F.greatest(F.lit(0), span["start"] - CONTEXT), span["start"])
    known = (
        F.when(kind == "email", match.rlike(rf"(?i)({ENDINGS})$"))
        .when(kind == "account", match.rlike(f"^({COUNTRIES})"))
        .when(kind == "phone", ~match.rlike(r"^\(?[01]"))
        .when(kind == "identity", ~match.rlike(r"^(000|666|9)"))
        .otherwise(True))
    shape = F.when(kind == "phone", F.length(_digits(match)) >= 10).otherwise(True)
    votes = (shape, known, before.rlike(ANNOUNCE), ~before.rlike(DENY))
    return F.concat(*[F.when(v, "1").otherwise("0") for v in votes])


def estimate(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of personal data by pattern of votes, by expectation-maximisation.

    ``counts`` says how often each pattern occurs. The labelers are taken to err
    independently. Estimates lie between what ``LABELERS`` assumes, with a share of one half, and
    what the candidates say, so that a corpus with one sort of candidates can't turn votes around.
    """
    n = len(LABELERS)
    assumed = list(LABELERS.values())
    share, right, wrong = 0.5, [r for r, _ in assumed], [w for _, w in assumed]

    def belief(pattern: str) -> float:
        yes, no = share, 1 - share
        for vote, r, w in zip(pattern, right, wrong):
            yes *= r if vote == "1" else 1 - r
            no *= w if vote == "1" else 1 - w
        return yes / (yes + no)

    for _ in range(rounds):
        beliefs = {p: belief(p) for p in counts}
        yes = sum(c * beliefs[p] for p, c in counts.items())
        no = sum(counts.values()) - yes
        weight = max(LEAST_WEIGHT, 2 * (yes + no))
        share = (yes + weight / 2) / (yes + no + weight)
        for i, (r, w) in enumerate(assumed):
            votes = [(c, beliefs[p]) for p, c in counts.items() if p[i] == "1"]
            right[i] = (sum(c * b for c, b in votes) + weight * r) / (yes + weight)
            wrong[i] = (sum(c * (1 - b) for c, b in votes) + weight * w) / (no + weight)
    return {p: belief(p) for p in PATTERNS}


def fit_classifier(counts: dict[str, int], beliefs: dict[str, float],
                   rounds: int = 5000) -> tuple[float, list[float]]:
    """Logistic regression of the beliefs on the votes: intercept and weight of each labeler.

    Patterns without candidates count too, half of the total weight being spread over all.
    """
    weights = [0.0] * (len(LABELERS) + 1)
    total = sum(counts.values())
    shares = {p: (counts.get(p, 0) / total if total else 1 / len(PATTERNS)) / 2 + 0.5 / len(PATTERNS)
              for p in PATTERNS}
    for _ in range(rounds):
        slope = [0.0001 * w for w in weights]
        for pattern, part in shares.items():
            x = [1.0, *map(float, pattern)]
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += part * (p - beliefs[pattern]) * v
        weights = [w - s for w, s in zip(weights, slope)]
    return weights[0], weights[1:]


def accepted_patterns(counts: dict[str, int], threshold: float = 0.5) -> list[str]:
    """Patterns of votes that the classifier takes for personal data."""
    intercept, weights = fit_classifier(counts, estimate(counts))
    return [p for p in PATTERNS if 1 / (1 + math.exp(-intercept - sum(
        w for w, v in zip(weights, p) if v == "1"))) >= threshold]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns ``doc_id``, ``base`` (the strict formats, by kind and then start) and ``added``
    (candidates that the classifier accepts and that overlap no strict match), arrays of
    ``start, order, end, kind, match`` with positions in code points, end exclusive. Null
    and empty texts have no spans. Rows keep their number, repeated ids included; other
    columns are ignored.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    has = {"email": "@", "phone": "+"}
    for kind, pattern in STRICT.items():
        sign = F.contains("text", F.lit(has[kind])) if kind in has else None
        found = add_spans(found, "text", kind, pattern, sign)
        found = found.withColumn(kind, F.filter(kind, lambda s: HOLDS[kind](s["match"])))
    for kind, pattern in WEAK.items():
        sign = F.col("text").rlike(r"(?i)[(\[]at[)\]]") if kind == "email" else None
        found = add_spans(found, "text", f"weak_{kind}", pattern, sign)
    base = F.concat(*[of_kind(F.col(k), k, i) for i, k in enumerate(STRICT)])
    weak = F.concat(*[of_kind(F.col(f"weak_{k}"), k, len(STRICT) + i) for i, k in enumerate(WEAK)])
    found = keep_apart(found.withColumn("base", base).withColumn("weak", weak), "weak", "base")
    found = stored(
        found.withColumn("text_blocks", F.when(F.size("weak") > 0, blocks(F.col("text")))).select(
            "doc_id", "base", "weak", F.transform("weak", _votes).alias("weak_votes")),
        "personal-data-candidates")
    counts = {r["votes"]: r["count"] for r in found.select(
        F.explode("weak_votes").alias("votes")).groupBy("votes").count()
        .collect()}  # at most 2 ** len(LABELERS) rows
    accepted = accepted_patterns(counts, threshold)
    added = F.transform(
        F.filter(F.arrays_zip("weak", "weak_votes"), lambda s: s["weak_votes"].isin(accepted)),
        lambda s: s["weak"])
    return found.select("doc_id", "base", added.alias("added"))
