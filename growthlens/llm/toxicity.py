"""Toxicity scores from a weighted grammar over clauses.

Words are tagged as insults, threats, targets, negations, reporting verbs or
anything else. A cascade of finite-state transducers rewrites each clause's
tags, so that an insult is told apart by its surroundings: aimed at someone,
negated, or reported from someone else. Only the resulting matches score.

A threat announces harm to someone. "I won't hurt you" denies it, "the fall
could hurt you" warns of it, and "he killed her" tells of it: none is a threat.

Which words insult, and how much each kind of match says, is learned from
labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import saved

#: Closed-class words of English, German, French and Spanish.
TARGETS = """you your yours yourself he him she her they them du dein ihr
tu toi lui elles ils usted ustedes vosotros tú ellos ellas""".split()
#: Targets that are objects wherever they stand, also some words before the verb.
OBJECTS = "dich dir euch ihn ihm ihnen te os".split()
#: Targets that are objects only right before the verb, and else may be its subject.
SUBJECTS_TOO = "sie vous".split()
#: Objects right before the verb, and else articles.
ARTICLES_TOO = "le la les lo los las".split()
NEGATIONS = """not never no cannot without neither nor nicht nie niemals kein keine keinen keinem
keiner ohne weder ne pas jamais sans aucun aucune nunca jamás tampoco sin ni""".split() + [
    f"{verb}n{mark}t" for mark in "'’" for verb in """is are was were do does did has have had wo ca could
    should would must need might""".split()]
#: Words of what may happen; unless the speaker is the one who may, they warn.
POSSIBLE = """could can may might kann können könnte könnten peut peuvent pourrait pourraient
puede pueden podría podrían""".split()
SPEAKERS = "i we ich wir je nous yo nosotros nosotras".split()
REPORTS = """said says called wrote quoted claimed alleged sagte sagt nannte schrieb
dit disait écrit appelait dijo dice llamó escribió""".split()
#: Infinitives and the first person's present and future, which announce; past forms tell.
THREATS = """kill murder hurt destroy strangle stab shoot töten umbringen verprügeln erschießen erwürgen
töte verprügle erschieße erwürge tuer frapper étrangler tuerai frapperai étranglerai
matar golpear disparar mato mataré golpearé dispararé""".split()
#: Threats written as one word with their target: "t'étrangler", "matarte".
AIMED_THREATS = [f"{target}{mark}étrangler" for target in "tl" for mark in "'’"] + [
    verb + target for verb in ("matar", "golpear", "disparar") for target in "te os le les lo la los las".split()]

INSULT, THREAT, AIMED_THREAT, NEGATION, REPORT, OTHER, BREAK = "ihanro."
TARGET, OBJECT, SUBJECT_TOO, ARTICLE_TOO = "tdsl"
MAYBE, SPEAKER = "pm"
#: Without one of these a clause has no match.
MATCHING = (INSULT, THREAT, AIMED_THREAT)
#: How many words after it a target still counts, less one: for insults, for threats.
REACH = {TARGET: (5, 0), OBJECT: (5, 5), SUBJECT_TOO: (5, 2), ARTICLE_TOO: (0, 2)}

#: What a kind of match says before any label has been seen: the chance that
#: a document with such a match is toxic. "+" aimed, "-" negated, "?" merely possible, "q" reported.
PRIOR = {"i": 0.7, "i+": 0.9, "i-": 0.3, "i+-": 0.4, "iq": 0.4, "i+q": 0.5, "i-q": 0.2, "i+-q": 0.3,
         "h+": 0.8, "h+-": 0.3, "h+q": 0.4, "h+-q": 0.2,
         "h+?": 0.3, "h+?q": 0.2}
PRIOR_DOCUMENTS = 4
NO_MATCH = ""


class Transducer:
    """A deterministic machine that rewrites one symbol at a time.

    ``step`` gives the next state and the output for a state and a symbol. The
    reachable table is laid out once for the symbols in ``alphabet``.
    """

    def __init__(self, alphabet: set[str], start, step: Callable[[object, str], tuple]) -> None:
        self.alphabet, self.start, self.table = alphabet, 0, {}
        numbers, todo = {start: 0}, [start]
        while todo:
            state = todo.pop()
            for symbol in alphabet:
                after, out = step(state, symbol)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                self.table[numbers[state], symbol] = numbers[after], out
        self.outputs = {out for _, out in self.table.values()}

    def then(self, start, step: Callable[[object, str], tuple]) -> Transducer:
        """The composition with a second machine that reads this one's output."""
        second = Transducer(self.outputs, start, step)

        def both(state: tuple, symbol: str) -> tuple:
            mine, middle = self.table[state[0], symbol]
            other, out = second.table[state[1], middle]
            return (mine, other), out

        return Transducer(self.alphabet, (0, 0), both)

    def rewrite(self, symbols: str) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            state, written = self.table[state, symbol]
            out.append(written)
        return out


def _qualify(state: tuple[int, int], symbol: str) -> tuple:
    """Mark insults up to three and threats up to four words after a negation,
    and threats up to three words after a word of what may happen.

    The second count is negative near the speaker, whose "could" still threatens.
    """
    negated, maybe = max(state[0] - 1, 0), state[1] - (state[1] > 0) + (state[1] < 0)
    if symbol == NEGATION:
        return (5, maybe), symbol
    if symbol == SPEAKER:
        return (negated, -4), OTHER
    if symbol == MAYBE:
        return (negated, maybe if maybe < 0 else 4), OTHER
    if symbol in MATCHING and negated > (symbol == INSULT):
        symbol += "-"
    elif symbol in (THREAT, AIMED_THREAT) and maybe > 0:
        symbol += "?"
    return (negated, maybe), symbol


def _aim(state: tuple[int, int, int, str], symbol: str) -> tuple:
    """Mark insults up to four words after a target, and threats up to three
    words before one or up to four after one that is their object; a threat
    without a target is no match."""
    target, threat, object_ = (max(left - 1, 0) for left in state[:3])
    waiting = state[3] if threat else ""
    kind, mark = symbol[0], symbol[1:]
    if symbol in REACH:
        for_insults, for_threats = REACH[symbol]
        object_ = max(object_, for_threats)
        if symbol == ARTICLE_TOO:
            return (target, threat, object_, waiting), OTHER
        return (for_insults, 0, object_, ""), "h+" + waiting if threat else TARGET
    if kind == AIMED_THREAT or kind == THREAT and object_:
        return (target, 0, object_, ""), "h+" + mark
    if kind == THREAT:
        return (target, 4, object_, mark), OTHER
    return (target, threat, object_, waiting), "i+" + mark if kind == INSULT and target else symbol


def _report(open_: bool, symbol: str) -> tuple:
    """Mark matches after a reporting verb in the same clause."""
    return open_ or symbol == REPORT, symbol + "q" if open_ and symbol[0] in "ih" else symbol


def clause_grammar() -> Transducer:
    alphabet = {INSULT, THREAT, AIMED_THREAT, NEGATION, REPORT, OTHER, MAYBE, SPEAKER, *REACH}
    return Transducer(alphabet, (0, 0), _qualify).then((0, 0, 0, ""), _aim).then(False, _report)


class _Tags(dict):
    """Tag of each word; words are looked up by their stems only once."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]) -> None:
        self._fixed = {w: tag for tag, group in (
            (THREAT, THREATS), (AIMED_THREAT, AIMED_THREATS), (REPORT, REPORTS), (NEGATION, NEGATIONS),
            (MAYBE, POSSIBLE), (SPEAKER, SPEAKERS),
            (TARGET, TARGETS), (OBJECT, OBJECTS), (SUBJECT_TOO, SUBJECTS_TOO), (ARTICLE_TOO, ARTICLES_TOO))
            for w in group}
        self._fixed |= dict.fromkeys(words, INSULT) | dict.fromkeys(".!?;:\n", BREAK)
        self._stems = stems
        super().__init__(self._fixed)

    def __missing__(self, word: str) -> str:
        if len(self) > 300_000:
            self.clear()
            self.update(self._fixed)
        tag = INSULT if any(word[:n] in self._stems for n in STEM_LENGTHS) else OTHER
        self[word] = tag
        return tag


STEM_LENGTHS = (5, 6)
_TOKENS = re.compile(r"\w+(?:['’]\w+)?|[.!?;:\n]")


class ToxicityModel:
    """Insulting words and stems with their weights, and the chance that each
    kind of match makes a document toxic."""

    def __init__(self, words: dict[str, float], stems: dict[str, float],
                 chances: dict[str, float] | None = None) -> None:
        self.words, self.stems = words, stems
        self.chances = {NO_MATCH: 0.05} | PRIOR | (chances or {})
        self._tags, self._grammar = _Tags(words, stems), clause_grammar()

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """Kind and word weight of each match in the whole text."""
        tokens = _TOKENS.findall((text or "").lower())
        tags = "".join(map(self._tags.__getitem__, tokens))
        if not any(tag in tags for tag in MATCHING):
            return []
        found, at = [], 0
        for clause in tags.split(BREAK):
            if any(tag in clause for tag in MATCHING):
                found += [(kind, self._weight(tokens[at + i]) if kind[0] == INSULT else 1.0)
                          for i, kind in enumerate(self._grammar.rewrite(clause)) if kind in PRIOR]
            at += len(clause) + 1
        return found

    def _weight(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS)])

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic: that any of its matches makes it so.

        Denied, possible and reported threats of one kind count once: a text
        that warns often is no threat.
        """
        harmless = 1.0 - self.chances[NO_MATCH]
        matches = self.matches(text)
        mild = {m for m in matches if m[0][0] == THREAT and m[0] != "h+"}
        for kind, weight in [*mild, *(m for m in matches if m not in mild)]:
            harmless *= 1.0 - self.chances[kind] * weight
        return 1.0 - harmless


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from the texts of ``docs`` (``doc_id``, ``text``) and
    ``labels`` (``doc_id``, ``toxic`` 0 or 1; other values are ignored).

    All labelled documents count. A word insults if it is found next to many
    different words, in several documents, and almost only in toxic ones: copies
    of one toxic document prove nothing about its words. A stem insults if that
    holds for its words together. Without labels the model knows no insults.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, {})
    labelled = saved(_packed_texts(docs, known, sum(sizes.values())).join(known, "doc_id"), "labelled")
    tells = _tells(sizes[1] / sum(sizes.values()))
    words, stems = _insults(labelled, tells)
    model = ToxicityModel(words, stems)
    return ToxicityModel(words, stems, _chances(labelled, model))


#: Bits of the filter for labelled documents: so many for each label, and at most. Beyond
#: that, more unlabelled texts pass it, which the join then drops.
BITS_PER_LABEL, MOST_BITS = 16, 1 << 26


def _packed_texts(docs: DataFrame, known: DataFrame, labels: int) -> DataFrame:
    """``doc_id`` and the compressed text of all documents in ``known`` and of few others.

    Joining labels moves texts between executors. A filter of a few bits per
    label, at most 8 MB, keeps most texts without a label from being moved.
    """
    size = min(MOST_BITS, max(1 << 15, labels * BITS_PER_LABEL))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(size))
    # Bitmaps hold 4,096 bytes each and count their bits from 1.
    bitmaps = known.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32_768).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") % 32_768 + 1)).alias("bits")).collect()
    known_bits = np.zeros((size // 32_768 + 1, 4_096), np.uint8)
    for row in bitmaps:
        known_bits[row["number"]] = np.frombuffer(row["bits"], np.uint8)
    known_bits = known_bits.ravel()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            kept = batch.filter(pa.array((known_bits[at >> 3] >> (at & 7) & 1).astype(bool)))
            texts = pa.array([zlib.compress(t.encode()) for t in kept["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([kept["doc_id"], texts], names=["doc_id", "packed"])

    return docs.where("text is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", place.alias("place")).mapInArrow(pack, "doc_id long, packed binary")


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (zlib.decompress(packed).decode() for packed in batch["packed"].to_pylist())


def _insults(labelled: DataFrame, tells: Column) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of insulting words and of insulting stems.

    Terms that mark toxic documents are searched first; only their neighbours
    are then compared.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000)):
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(_texts(batch), batch["toxic"].to_pylist()):
                for term in {t for w in set(_words(text)) for t in _terms(w)}:
                    counts.setdefault(term, [0, 0])[toxic] += 1
            yield _rows(_COUNTS, [(t, *c) for t, c in counts.items()])

    totals = labelled.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    candidates = {r["term"] for r in totals.where(tells).select("term").collect()}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000)):
            found = []
            for row in zip(_texts(batch), batch["doc_id"].to_pylist(), batch["toxic"].to_pylist()):
                words = _words(row[0])
                found += {(term, word, before, *row[1:]) for before, word in zip(["", *words], words)
                          for term in _terms(word) if term in candidates}
            yield _rows(_NEIGHBOURS, found)

    contexts = (labelled.mapInArrow(neighbours, "term string, word string, before string, doc_id long, toxic int")
                .groupBy("term", "word", "before")
                .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"),
                     F.max(1 - F.col("toxic")).alias("clean")))
    telling = (contexts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
        F.count_distinct("doc_id").alias("docs"), F.count_distinct("word").alias("words"))
        .where(tells & (F.col("docs") >= 5) & (~F.endswith("term", F.lit(STEM)) | (F.col("words") >= 3)))
        .select("term", ((F.col("toxic") + 1) / (F.col("toxic") + F.col("clean") + 1.25)).alias("weight")).collect())
    weights = {r["term"]: r["weight"] for r in telling}
    return ({t: w for t, w in weights.items() if not t.endswith(STEM)},
            {t.removesuffix(STEM): w for t, w in weights.items() if t.endswith(STEM)})


_KINDS = pa.schema([("kind", pa.string()), ("toxic", pa.int64()), ("docs", pa.int64())])
#: Marks a term that is the beginning of words.
STEM = "*"
_COUNTS = pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])
_NEIGHBOURS = pa.schema([("term", pa.string()), ("word", pa.string()), ("before", pa.string()),
                         ("doc_id", pa.int64()), ("toxic", pa.int32())])


def _words(text: str) -> list[str]:
    return [t for t in _TOKENS.findall(text.lower()) if t not in ".!?;:\n"]


def _terms(word: str) -> list[str]:
    return [word, *(word[:n] + STEM for n in STEM_LENGTHS if len(word) > max(STEM_LENGTHS))]


def _rows(schema: pa.Schema, rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _tells(usual: float) -> Column:
    """Whether a term's count in toxic and clean texts marks toxic ones.

    Its toxic share must exceed 0.8 and exceed ``usual``, that of all texts, by
    more than chance explains (16 nats).
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    p = toxic / (toxic + clean)
    evidence = (toxic + clean) * (p * F.log(p / usual)
                                  + F.when(clean > 0, (1 - p) * F.log((1 - p) / (1 - usual))).otherwise(0))
    return (p > 0.8) & (evidence > 16)


def _chances(labelled: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Toxic share of documents with each kind of match, drawn to the prior
    while there are few."""

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows(_KINDS, [
                (kind, toxic, 1) for text, toxic in zip(_texts(batch), batch["toxic"].to_pylist())
                for kind in {kind for kind, _ in model.matches(text)} or {NO_MATCH}])

    counted = (labelled.mapInArrow(kinds, "kind string, toxic long, docs long")
               .groupBy("kind").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).collect())
    prior = model.chances
    return {r["kind"]: min(0.99, (r["toxic"] + PRIOR_DOCUMENTS * prior[r["kind"]]) / (r["docs"] + PRIOR_DOCUMENTS))
            for r in counted}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    Null and empty texts get the score of a text without matches. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([model.score(t.as_py()) for t in batch["text"]], pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
