"""Quality rules kept as a ledger: measurements and one failure bit per rule and document.

Every rule is evaluated once.  Policies are masks over the bits, so a new policy, or the effect
of dropping a rule, needs the ledger only and never the texts again.  Everything is built from
Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, a SQL condition over the measurements, is true."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of what is tolerated: documents failing any of ``reject`` go, and so do those
    failing more than ``tolerated`` of ``count``."""

    version: str
    reject: tuple[str, ...]
    count: tuple[str, ...] = field(default=())
    tolerated: int = 0


#: A rule's bit is its place in this list; new rules are added at the end only.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
    Rule("shouting", "100 * n_capital_words > 40 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_words"))
DEFAULT = Policy("v1", tuple(r.name for r in RULES))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements the rules use, each a long.

    Words are runs of anything but ASCII white space; a null text has none.  ``word_chars`` counts
    code points in words, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside three-word windows
    that occur twice or more, and ``n_capital_words`` the words of two or more letters without a
    lower-case one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("_words", words).withColumn("_lines", lines)
           .withColumn("_windows", F.when(F.size("_words") >= 3, F.transform(
               F.sequence(F.lit(1), F.size("_words") - 2),
               lambda i: F.struct(F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1))
                                  .alias("h"), i.alias("i")))).otherwise(F.array()))
           .withColumn("_sorted", F.sort_array("_windows")))
    def hash_at(i: Column) -> Column:
        return F.get("_sorted", i)["h"]

    # A window repeats when a neighbour in hash order has its hash; positions then lie in text order.
    out = out.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: ((x["h"] == hash_at(i + 1))
                               | ((i > 0) & (x["h"] == hash_at(F.greatest(i - 1, F.lit(0))))))),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return out.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: w.rlike(r"\p{Lu}.*\p{Lu}") & ~w.rlike(r"\p{Ll}"))).cast("long")
        .alias("n_capital_words"))


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` rows with ``failed``, whose bit i says that rule i failed."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    return measured(docs, text).withColumn("failed", reduce(Column.bitwiseOR, bits))


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    at = {r.name: i for i, r in enumerate(rules)}
    return sum(1 << at[n] for n in set(names))


def passes(policy: Policy, failed: str | Column = "failed", rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes a policy."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return ((bits.bitwiseAND(F.lit(mask(policy.reject, rules))) == 0)
            & (F.bit_count(bits.bitwiseAND(F.lit(mask(policy.count, rules)))) <= policy.tolerated))


def ablations(rows: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it keeps out.

    Ledger rows are first counted per distinct bit pattern, so the rules are compared on at most
    2 ** rules rows.
    """
    patterns = rows.groupBy("failed").agg(F.count("*").alias("n"))
    names = [n for n in dict.fromkeys(policy.reject)]
    own = F.col("failed").bitwiseAND(F.lit(mask(policy.reject, rules)))
    sums = [F.sum(F.when(own.bitwiseAND(F.lit(mask((n,), rules))) != 0, F.col("n")).otherwise(0)) for n in names]
    alone = [F.sum(F.when(own == mask((n,), rules), F.col("n")).otherwise(0)) for n in names]
    return patterns.agg(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(a, F.lit(0)).alias("failing"), F.coalesce(b, F.lit(0)).alias("only"))
        for n, a, b in zip(names, sums, alone, strict=True)]).alias("r")).select(F.inline("r"))
