"""Personal data: find it, list its spans and mask it, all in Spark expressions.

Four kinds follow fixed formats: e-mail addresses, IPv4 addresses, card numbers and phone numbers. Other
secrets have no fixed format: keys, national phone numbers, identity and account numbers, written-out addresses.
For them, generous patterns propose overlapping spans, boosted trees score each by its form and the words around
it, and a calibrated threshold decides. Proposals that a word announces, or of a usual form, are always taken.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actilake.llm.boosting import BoostedTrees
from actilake.session import work_dir

KINDS = ("email", "ip", "card", "phone", "secret")
PLACE = "struct<start:long,end:long>"
SPAN = f"array<{PLACE}>"
CANDIDATE = "struct<start:long,end:long,sure:boolean,x:array<double>>"
RUN = 256

# Separators inside an address or number are first replaced by the character U+0001, which then stands only between two
# characters that belong together. So the patterns need no repeated groups: these recurse once per repetition in
# Java's matcher and exhaust its stack on long texts.
_INNER_DOT = r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])"
_INNER_GAP = r"(?<=[0-9])[ -](?=[0-9])"
_EMAIL = r"(?:(?<![A-Za-z0-9._%+\x01-])|\G)[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++\x01[A-Za-z0-9\x01-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9\x01]++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Words that announce a secret, a phone number, and an identity or account number.
_SECRET_WORD = r"(?i)(pass|pwd|secret|token|key|auth|credential)[a-z_ -]{0,12}[ ]?[:=][ ]?[\"']?$"
_NUMBER_WORD = r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell|ssn|passport|account|acct|iban|social security|tax id)( number| no)?[ ]?[.:=#]{0,2}[ ]?$"
_NEVER = r"(?!)"
_KEY = "[A-Za-z0-9_/+-]"
#: A digit among eight characters of a key, looked for at digits alone, as most words have none.
_KEY_GUARD = "[0-9](?:" + "|".join(f"(?<={_KEY}{{{n}}}){_KEY}{{{8 - n}}}" for n in range(1, 9)) + ")"
#: Proposals, which may overlap: a guard for the whole text, the pattern, what a match must hold, the words that announce it and its usual forms.
_PROPOSALS = (
    # any run without spaces that holds a digit and is long enough to be a key
    (_KEY_GUARD, rf"(?<!{_KEY})(?=[A-Za-z_/+-]*+[0-9]){_KEY}{{8,}}+", r"[0-9]", _SECRET_WORD, _NEVER),
    # groups of digits: national phone numbers such as (555) 123-4567, identity numbers such as 123-45-6789, account numbers
    (r"[0-9][0-9 ().-]{5}", r"(?<![A-Za-z0-9+._/-])\(?[0-9][0-9 ().-]{5,24}[0-9](?![A-Za-z0-9_/-])", r"(?:[0-9][^0-9]*+){7}", _NUMBER_WORD,
     r"^(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"),
    # international account numbers
    (r"[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[0-9]", _NUMBER_WORD,
     r"^[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){1,2}(?: ?[0-9]{4}){2,5}(?: ?[A-Z0-9]{1,3})?$"),
    # addresses written out, such as name at host dot com
    (r"(?i)\bdot\b", r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[(\[]? ?\bat\b ?[)\]]? ?[a-z0-9-]{1,63}+(?: ?[(\[]? ?\bdot\b ?[)\]]? ?[a-z0-9-]{2,63}+){1,4}", r".", _NEVER,
     r"(?i)dot\b ?[)\]]? ?(?:com|org|net|edu|gov|info|io|[a-z]{2})$"),
)
CONTEXT = 32
NUMBERS = 9  # that describe a proposed secret


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str,
          enter: Callable[[Column, Column], Column] = lambda state, part: state) -> Column:
    """Go through an array in order: from the state and an item, `step` gives the next state and an array of results of
    type `kind`. All results in one array.

    Results are gathered in runs of RUN items, so the time grows with their number and not with its square. `enter` gives the state
    at the start of a run from the one before and the run's items.
    """
    def one(done: Column, item: Column) -> Column:
        following, results = step(done["state"], item)
        return F.struct(following.alias("state"), F.concat(done["out"], results).alias("out"))

    def run(done: Column, part: Column) -> Column:
        begin = F.struct(enter(done["state"], part).alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(part, begin, one, lambda d: F.struct(d["state"].alias("state"), F.concat(done["out"], F.array(d["out"])).alias("out")))

    def whole(all_items: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.greatest(F.size(all_items), F.lit(1)) - 1) / RUN).cast("int"))
        begin = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.flatten(F.aggregate(F.transform(runs, lambda i: F.slice(all_items, i * RUN + 1, F.lit(RUN))), begin, run, lambda d: d["out"]))

    return F.get(F.transform(F.array(items), whole), F.lit(0))  # the items are computed once and named


def _if(condition: Column, value: Column, kind: str) -> Column:
    """An array of the value, or an empty one."""
    return F.when(condition, F.array(value)).otherwise(F.array().cast(f"array<{kind}>"))


def _match_gaps(text: Column, pattern: str, keep: Callable[[Column], Column] | None) -> Column:
    """Every match with the text between it and the one before, and whether it passes `keep`. The text after the last
    match comes with a null in its place, which does not pass."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return F.zip_with(found, between, lambda m, gap: F.struct(gap.alias("gap"), m.alias("value"), (keep(m) if keep else m.isNotNull()).alias("ok")))


def matches(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Start and end (code points, end exclusive) of every match that passes `keep`."""
    def step(at: Column, m: Column) -> tuple[Column, Column]:
        begin = at + F.length(m["gap"])
        end = begin + F.length(m["value"])
        return end, _if(m["ok"], F.struct(begin.alias("start"), end.alias("end")), PLACE)

    return _scan(_match_gaps(text, pattern, keep), F.lit(0).cast("long"), step, PLACE)


def matches_in_context(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """The same with each match's value and the CONTEXT characters before it."""
    last = lambda value: F.substring(value, -CONTEXT, CONTEXT)
    kind = "struct<start:long,end:long,value:string,before:string>"

    def step(done: Column, m: Column) -> tuple[Column, Column]:
        begin = done["at"] + F.length(m["gap"])
        end, before = begin + F.length(m["value"]), last(F.concat(done["before"], m["gap"]))
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(F.concat(before, m["value"])).alias("before")), _if(m["ok"], span, kind)

    return _scan(_match_gaps(text, pattern, keep), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before")), step, kind)


def fixed_spans(text: Column) -> dict[str, Column]:
    """Spans of the four kinds with fixed formats; matches that fail their check are left out."""
    plain = F.translate(text, "\x01", "\x02")
    empty = F.array().cast(SPAN)
    byte = lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.length(F.ltrim(part, F.lit("0"))) == 0)
    checks = {
        "email": (text.contains("@"), F.regexp_replace(plain, _INNER_DOT, "\x01"), _EMAIL, None),
        "ip": (text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), text, _IP, lambda m: F.forall(F.split(m, r"\."), byte)),
        "card": (text.rlike(r"[0-9](?:[ -]?[0-9]){15}"), F.regexp_replace(plain, _INNER_GAP, "\x01"), _CARD,
                 lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))),
        "phone": (text.contains("+"), text, _PHONE, lambda m: F.length(_digits(m)).between(8, 15)),
    }
    return {kind: F.when(guard, matches(source, pattern, keep)).otherwise(empty) for kind, (guard, source, pattern, keep) in checks.items()}


def candidates(text: Column) -> Column:
    """Proposed secrets with their form and context: start, end, whether they are sure, and the numbers that the trees use."""
    def describe(span: Column, kind: int, announced: str, usual: str) -> Column:
        value, before = span["value"], span["before"]
        count = lambda chars: (F.length(value) - F.length(F.regexp_replace(value, chars, ""))).cast("double")
        size = F.length(value).cast("double")
        distinct = F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))).cast("double")
        changes = F.size(F.split(value, r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")).cast("double")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), (before.rlike(announced) | value.rlike(usual)).alias("sure"), F.array(
            size, count("[0-9]") / size, count("[a-f]") / size, count("[A-Z]") / size, distinct / F.least(size, F.lit(64.0)), changes / size,
            before.rlike("[:=] ?[\"']?$").cast("double"), before.rlike("[\"']$").cast("double"), F.lit(float(kind))).alias("x"))

    def proposed(kind: int, guard: str, pattern: str, holds: str, announced: str, usual: str) -> Column:
        spans = F.transform(matches_in_context(text, pattern, lambda m: m.rlike(holds)), lambda s: describe(s, kind, announced, usual))
        return F.when(text.rlike(guard), spans).otherwise(F.array().cast(f"array<{CANDIDATE}>"))

    return F.concat(*(proposed(kind, *p) for kind, p in enumerate(_PROPOSALS)))


def _apart(proposed: Column, taken: Column) -> Column:
    """The proposed spans that overlap none of the taken ones.

    All are put in order of their starts. Going forward, a span must begin where the taken ones before it have ended; going back,
    it must end before the next taken one begins.
    """
    kind = f"struct<start:long,order:int,end:long,span:{CANDIDATE}>"

    def placed(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                                                     (s if order else F.lit(None).cast(CANDIDATE)).alias("span")))

    def forward(reach: Column, s: Column) -> tuple[Column, Column]:
        fixed = s["order"] == 0
        return F.when(fixed, F.greatest(reach, s["end"])).otherwise(reach), _if(fixed | (s["start"] >= reach), s, kind)

    def back(following: Column, s: Column) -> tuple[Column, Column]:
        fixed = s["order"] == 0
        return F.when(fixed, s["start"]).otherwise(following), _if(~fixed & (s["end"] <= following), s["span"], CANDIDATE)

    some = _scan(F.array_sort(F.concat(placed(taken, 0), placed(proposed, 1))), F.lit(0).cast("long"), forward, kind)
    return F.when(F.size(taken) == 0, proposed).otherwise(_scan(F.reverse(some), F.lit(2**62).cast("long"), back, CANDIDATE))


def _outermost(spans: Column) -> Column:
    """The distinct spans that are in no other one, in order."""
    def step(reach: Column, s: Column) -> tuple[Column, Column]:
        end = -s["back"]
        return F.greatest(reach, end), _if(end > reach, F.struct(s["start"].alias("start"), end.alias("end")), PLACE)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"))))
    return _scan(ordered, F.lit(0).cast("long"), step, PLACE)


def train_secret_model(docs: DataFrame, sample: int = 4000) -> BoostedTrees:
    """Boosted trees for secrets, fitted on at most `sample` sure candidates and as many others.

    Candidates announced by a word such as "password", or of a usual form, are the positive examples. That word is not
    among the features, so the trees learn what such values look like and find them without it. Others are negative
    unless they overlap a positive one or a span of a fixed kind. Both are drawn separately, so rare secrets are
    learned too, and weighted by their numbers when the threshold is set.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumn("c", candidates(F.col("text")))
    known = F.concat(F.flatten(F.array(*fixed_spans(F.col("text")).values())), F.transform(F.filter("c", lambda c: c["sure"]), lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"))))
    others = _apart(F.filter("c", lambda c: ~c["sure"]), F.col("known"))
    # Conditions on the arrays stand in the columns, or after the rows are made: as filters before that, they would search each text again.
    found = found.withColumn("known", F.when(F.size("c") > 0, known).otherwise(F.array().cast(SPAN)))
    found = found.select("doc_id", F.explode_outer(F.when(F.size("c") > 0, F.concat(F.filter("c", lambda c: c["sure"]), others))).alias("c")).where("c is not null")
    path = work_dir(docs.sparkSession, "secret-candidates")
    found.select("c.sure", "c.x", F.xxhash64("doc_id", "c.start").alias("draw")).write.mode("overwrite").parquet(path)
    found = docs.sparkSession.read.schema("sure boolean, x array<double>, draw long").parquet(path)
    many = {r.sure: r["count"] for r in found.groupBy("sure").count().collect()}
    drawn = {sure: found.where(F.col("sure") == sure).orderBy("draw", "x").limit(sample).collect() for sure in many}
    rows = [r for part in drawn.values() for r in part]
    x = np.array([r.x for r in rows], float).reshape(-1, NUMBERS)
    return BoostedTrees.fit(x, np.array([r.sure for r in rows], bool), np.array([many[r.sure] / len(drawn[r.sure]) for r in rows], float))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs' doc_id and text with the spans of each kind, an array column for every name in KINDS.

    A null text counts as empty and has no spans. Spans of kind secret never overlap one of a fixed kind.
    """
    model = train_secret_model(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumns(fixed_spans(F.col("text")))
    fixed = F.flatten(F.array(*KINDS[:4]))
    taken = F.filter(candidates(F.col("text")), lambda c: c["sure"] | (model.score(c["x"]) >= model.threshold))
    return found.withColumn("taken", taken).withColumn("secret", F.when(F.size("taken") > 0, _outermost(_apart(F.col("taken"), fixed))).otherwise(F.array().cast(SPAN))).drop("taken")


def _named(kind: str) -> Column:
    """The spans of a kind with its name, ordered by where they start."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def listed(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by kind and then start, joined by commas."""
    spans = F.flatten(F.array(*map(_named, kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """docs with every span replaced by its kind in brackets, such as [email].

    Overlapping spans are masked as one, under the kind of the first. A null text stays null; other columns
    stay as they are (n_chars, if there is one, follows the text).
    """
    rest = [c for c in docs.columns if c != "text"]
    found = find_personal_data(docs.select(F.struct(*rest, F.col("text").isNull().alias("no text")).alias("doc_id"), "text"))
    spans = F.array_sort(F.flatten(F.array(*map(_named, KINDS))))
    length = F.length("text").cast("long")
    closing = F.array(F.struct(length.alias("start"), length.alias("end"), F.lit(None).cast("string").alias("kind")))

    def enter(done: Column, part: Column) -> Column:
        """Cut out the text that a run of spans is in, as a long text is searched from its start for each place in it."""
        piece = F.substring("text", done["at"].cast("int") + 1, (F.element_at(part, -1)["start"] - done["at"]).cast("int"))
        return F.struct(done["at"].alias("at"), done["at"].alias("first"), piece.alias("piece"))

    def step(done: Column, s: Column) -> tuple[Column, Column]:
        kept = F.substring(done["piece"], (done["at"] - done["first"]).cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        mark = F.coalesce(F.concat(F.lit("["), s["kind"], F.lit("]")), F.lit(""))
        following = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["first"].alias("first"), done["piece"].alias("piece"))
        return following, _if(s["start"] >= done["at"], F.concat(kept, mark), "string")

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("first"), F.lit("").alias("piece"))
    masked = F.array_join(_scan(F.concat(spans, closing), begin, step, "string", enter), "")
    text = F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    out = found.select("doc_id.*", text.alias("text")).withColumn("text", F.when(~F.col("no text"), F.col("text")))
    if "n_chars" in rest:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return out.select(docs.columns)
