"""Personal data: pattern matches, and terms that give a protected value away by co-occurrence."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.llm.text import saved, whole_text

# Patterns in the order in which matches at one place are listed. Runs are matched possessively
# and only from their start (or where the last match ended), so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Shares of a value's information that a term may disclose: generalised from the first on,
# removed from the second on.
GENERALISE, REMOVE = 0.5, 0.8
LETTERS = r"\p{L}\p{N}"
SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
    "card": lambda m: F.when(F.length(_digits(m)).between(12, 19), _luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _placed(text: Column, pattern: Column, matches: Column, order: int, kind: str | Column, valid: Callable) -> Column:
    """Spans of the valid matches: each begins after all text between and in earlier matches."""
    widths = F.zip_with(
        F.split(text, pattern, -1),
        matches,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("width"), match.alias("match")),
    )
    widths = F.filter(widths, lambda w: w["match"].isNotNull())
    empty = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, w: Column) -> Column:
        start = state["at"] + w["gap"]
        name = F.lit(kind) if isinstance(kind, str) else kind
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), (start + w["width"]).alias("end"), name.alias("kind"))
        spans = F.when(valid(w["match"]), F.concat(state["spans"], F.array(span.cast(SPAN)))).otherwise(state["spans"])
        return F.struct((start + w["width"]).alias("at"), spans.alias("spans"))

    folded = F.aggregate(widths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.exists(matches, valid), folded).otherwise(empty)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: the spans of all emails, addresses, cards and phone numbers, by start then kind.

    Starts and ends count code points, the end is exclusive. Matches of one kind do not
    overlap; a match that fails its check is dropped without a second try.
    """
    text = F.col("text")
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"__{k}") for k, p in PATTERNS.items()])
    spans = [_placed(text, F.lit(p), F.col(f"__{k}"), i, k, VALID[k]) for i, (k, p) in enumerate(PATTERNS.items())]
    return found.withColumn("base", F.array_sort(F.concat(*spans))).drop(*[f"__{k}" for k in PATTERNS])


def _words(text: Column) -> Column:
    return F.split(text, f"[^{LETTERS}]+")


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(_words(text)), lambda w: F.length(w) > 2)


def _entities(text: Column, spans: Column) -> Column:
    """What the spans stand for in any spelling: mailboxes without tag, mail domains, plain digits, addresses."""

    def pooled(s: Column) -> Column:
        value = F.lower(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
        mailbox = F.regexp_replace(value, r"\+[^@]*@", "@")
        names = F.when(s["kind"] == "email", F.array(mailbox, F.substring_index(value, "@", -1)))
        return names.when(s["kind"] == "ip", F.array(value)).otherwise(F.array(_digits(value)))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(spans, pooled))))


def _protected_texts(read: DataFrame) -> DataFrame:
    """Distinct texts with protected values: ``number``, ``copies``, ``entities``, and the other ``words`` with their places."""
    text, value = F.col("text"), lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"])
    texts = read.filter(F.size("base") > 0).select(
        F.xxhash64("text").alias("number"),
        _entities(text, F.col("base")).alias("entities"),
        _words(text).alias("words"),
        _words(F.array_join(F.transform("base", value), " ")).alias("own"),
    )
    texts = texts.groupBy("number", "entities", "words", "own").agg(F.count(F.lit(1)).alias("copies"))
    near = lambda w, i: F.struct(w.alias("term"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("place"))
    other = lambda w: (F.length(w["term"]) > 2) & ~F.array_contains("own", w["term"])
    return texts.select("number", "copies", "entities", F.filter(F.transform("words", near), other).alias("words"))


def _vouched(n: str) -> Column:
    """Share of the evidence that is left when no text vouches for itself."""
    return (F.col(n) - 1) / F.col(n)


def revealing_terms(read: DataFrame) -> DataFrame:
    """Terms that disclose a protected value: ``term`` and ``disclosed``, the greatest share over all values.

    ``read`` has ``text`` and ``base``. With p the chance that a document with the term holds
    the value, and q that of any document, the term discloses the divergence of p from q in
    relation to the value's whole information, -log q: 0 if they are independent, 1 if the
    term is certain to stand beside the value. p is lowered for small evidence: one of the
    texts is left out, and uses between the same two words, as in near copies, are one.
    """
    protected = saved(_protected_texts(read), "protected")
    # A term cannot disclose more of one value than its share of documents with any value,
    # so frequent words are ruled out by counts before anything is joined to their uses.
    inside = protected.select("copies", F.explode(F.array_distinct("words.term")).alias("term"))
    inside = inside.groupBy("term").agg(F.sum("copies").alias("n_inside"), F.count(F.lit(1)).alias("n_texts"))
    spread = read.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    bound = _vouched("n_texts") * F.col("n_inside") / F.col("n_term")
    able = inside.filter(_vouched("n_texts") >= GENERALISE).join(spread, "term").filter(bound >= GENERALISE)
    able = saved(able.select("term", "n_term"), "able")

    uses = protected.select("number", "copies", "entities", F.explode("words").alias("word"))
    uses = uses.select("number", "copies", "entities", "word.*").join(able, "term")
    uses = uses.select("number", "copies", "term", "n_term", "place", F.explode("entities").alias("entity"))
    # One row for each text first, then one for each term and value.
    pairs = uses.groupBy("entity", "term", "n_term", "number").agg(F.first("copies").alias("copies"), F.min("place").alias("place"))
    pairs = pairs.groupBy("entity", "term", "n_term").agg(F.sum("copies").alias("n_both"), F.countDistinct("place").alias("n_places"))
    known = protected.select("copies", F.explode("entities").alias("entity")).groupBy("entity").agg(F.sum("copies").alias("n_value"))

    documents = read.count()
    p = _vouched("n_places") * F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0))
    q = F.col("n_value") / F.lit(documents)
    pairs = pairs.filter(p >= GENERALISE).join(known, "entity").filter((q < p) & (p < 1))
    gained = p * F.log(p / q) + (1 - p) * F.log((1 - p) / (1 - q))
    revealing = pairs.groupBy("term").agg(F.max(-gained / F.log(q)).alias("disclosed"))
    return saved(revealing.filter(f"disclosed >= {GENERALISE}"), "revealing")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every whole text: ``doc_id``, ``text``, ``base`` and ``spans``.

    ``spans`` adds to the pattern matches the terms that disclose a protected value, of
    kind ``generalised`` or ``removed``, where they do not overlap a match. Null texts count
    as empty and have no spans; rows without a doc_id get pattern matches only.
    """
    read = pattern_spans(docs.withColumn("text", whole_text()))
    revealing = revealing_terms(read)
    uses = read.filter("doc_id IS NOT NULL").select("doc_id", F.explode(_terms(F.col("text"))).alias("term"))
    strict = F.collect_list(F.when(F.col("disclosed") >= REMOVE, F.col("term")))
    mild = F.collect_list(F.when(F.col("disclosed") < REMOVE, F.col("term")))
    pattern = lambda terms: F.concat(F.lit(f"(?<![{LETTERS}])(?:"), F.array_join(terms, "|"), F.lit(f")(?![{LETTERS}])"))
    hits = uses.join(revealing, "term").distinct().groupBy("doc_id")
    hits = hits.agg(pattern(strict).alias("__removed"), pattern(mild).alias("__generalised"))
    # The hits are few and are written first, so that Spark knows their size for the join.
    joined = read.join(saved(hits, "hits"), "doc_id", "left")
    spans = [F.col("base")]
    for order, kind in enumerate(("removed", "generalised"), len(PATTERNS)):
        own = F.col(f"__{kind}")
        matches = F.filter(F.regexp_extract_all("text", own, F.lit(0)), lambda m: m != "")
        found = _placed(F.col("text"), own, matches, order, kind, lambda m: F.lit(True))
        apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        usable = own.isNotNull() & ~own.contains("(?:)")
        spans.append(F.when(usable, F.filter(found, apart)).otherwise(F.array().cast(f"array<{SPAN}>")))
    return joined.withColumn("spans", F.array_sort(reduce(F.concat, spans))).drop("__removed", "__generalised")


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; all rows and columns stay as they are otherwise.

    Pattern matches and generalised terms become their kind in brackets, removed terms go.
    Where spans overlap, the first one counts and the other's rest goes with it. Null
    texts stay null; ``n_chars``, where there is one, follows the new text.
    """
    # All columns travel in one, so that none can clash with those made here.
    found = find_personal_data(docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row")))

    def step(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[TERM]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        before = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        fresh = F.when(s["start"] >= state["at"], F.concat(state["out"], before, label)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), fresh.alias("out"))

    folded = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    changed, row = F.size("spans") > 0, F.col("__row")
    new = {"text": F.when(changed, folded).otherwise(row["text"])}
    if "n_chars" in docs.columns:
        length = F.length(folded).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(row["n_chars"])
    return found.select(*[new.get(c, row[c]).alias(c) for c in docs.columns])
