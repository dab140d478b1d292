"""Score toxicity from the clauses matched by the grammar in :mod:`weekahead.llm.transducers`.

The grammar operates on word classes. A small built-in lexicon covers English, German, French and Spanish, and
corpus-specific insults are learned from labelled documents. The labels are also used to calibrate a text's summed
clause scores, both in total and normalized by length. Scoring requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from weekahead.functions.numeric import double, total
from weekahead.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.calibration import Calibration
from weekahead.llm.rows import unpack_rows, pack_row_without_text
from weekahead.llm.staging import stage
from weekahead.llm.transducers import (
    INSULT,
    INTENT,
    NEGATION,
    OTHER,
    PAUSE,
    QUOTE,
    REPORT,
    SPEAKER,
    TARGET,
    VIOLENCE,
    ComposedTransducer,
)
from weekahead.llm.words import TokenizedBatch
from weekahead.sources.shared import scratch_folder

# The built-in words of each class, in English, German, French and Spanish.
WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid
        arschloch dumm dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    INTENT: "will shall gonna going i'll we'll  werde werden  vais allons  voy vamos",
    VIOLENCE: """
        choke hurt kill murder punch shoot stab strangle torture
        erschieße ersteche töte
        tuer égorger
        matar mataré""",
    TARGET: "you you're your yours yourself yourselves  du dich dir dein euch  tu toi vous  tú eres usted vosotros",
    NEGATION: "not no never aren't don't isn't wasn't weren't won't wouldn't  nicht kein keine nie  pas jamais  nunca",
    REPORT: """
        said says told wrote called calls shouted yelled claimed quoted
        sagte schrieb nannte
        dit écrit traité
        dijo escribió llamó""",
    SPEAKER: "i we  ich wir  j'ai  yo",
    QUOTE: '"',
    PAUSE: ",",
}
# A single built-in insult scores below 0.5; crossing that threshold requires a target or a second insult.
_BUILT_IN_INSULT_WEIGHT = 0.4
_DEFAULT_CALIBRATION = Calibration((8.0, 0.0, -4.0))
# A learned term ending in "*" is a stem that matches any longer word with that prefix.
_STEM_LENGTHS = range(4, 8)
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or chr(byte).isalnum() or chr(byte) in "'\"," for byte in range(256)]
)
_IS_CLAUSE_END = np.array([chr(byte) in ".!?;\n" for byte in range(256)])
_IS_LINE_END = np.arange(256) == ord("\n")


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Settings for learning insults from up to ``most_documents`` labelled documents.

    A term's precision is the Wilson lower bound, with z-score ``deviations``, on the toxic fraction of the documents
    that contain its words. Each toxic document contributes only the terms of its ``votes`` most predictive words, which
    excludes words that merely co-occur with an insult. Calibration uses cross-validation: each of the ``folds`` folds
    is scored with terms learned from the others.
    """

    most_documents: int = 20_000
    deviations: float = 2.0
    least_precision: float = 0.25
    most_precision: float = 0.8
    votes: int = 2
    folds: int = 4

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError("calibration takes at least two folds")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. ``insults`` maps learned terms to weights; an unfitted model uses only the built-in lexicon."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: Calibration = _DEFAULT_CALIBRATION
    grammar: ComposedTransducer = field(
        default_factory=ComposedTransducer, compare=False
    )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: LexiconTrainingConfig = LexiconTrainingConfig(),
    ) -> "ToxicityModel":
        """Fit on ``labels`` (``doc_id``, ``toxic``). Nulls are ignored; conflicts for an id or text resolve to 1."""
        labels_by_id = (
            labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
        )
        sample = (
            labels_by_id.agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64("doc_id"))
            .limit(config.most_documents)
        )
        examples = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
            broadcast(sample), "doc_id"
        )
        examples = (
            examples.groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("key", xxhash64("text"))
        )
        with scratch_folder(docs.sparkSession) as folder:
            examples = stage(
                examples.withColumn("fold", pmod("key", config.folds)), folder
            )
            # One lexicon per held-out fold, plus a final one trained on all folds.
            lexicons = [{} for _ in range(config.folds + 1)]
            grammar = ComposedTransducer()
            for held_out, term, precision in _select_predictive_terms(
                examples, config, folder
            ).collect():
                lexicons[held_out][term] = -math.log1p(
                    -min(precision, config.most_precision)
                )
            *fold_models, model = (
                cls(insults, grammar=grammar) for insults in lexicons
            )
            fold_scores = [
                m._with_scores(examples.filter(f"fold = {n}"), ["key", "toxic"])
                for n, m in enumerate(fold_models)
            ]
            scored = stage(
                reduce(DataFrame.union, fold_scores).drop("worst_clause"), folder
            )
            scored = scored.orderBy("key").limit(config.most_documents).toArrow()
        evidence, n_words, toxic = (
            scored[name].to_numpy() for name in ("evidence", "n_words", "toxic")
        )
        if len(np.unique(toxic)) < 2:
            return model
        return replace(
            model,
            calibration=_DEFAULT_CALIBRATION.refit(
                _calibration_features(evidence, n_words), toxic
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, regardless of id. Only the text is scored.

        ``n_words``, ``n_clauses`` (matched clauses), their summed ``evidence`` and ``worst_clause`` explain the score.
        Texts with no match, including null or empty ones, score 0. Duplicate rows are preserved, and empty input gives
        no rows. Very long texts are processed in full, using tens of bytes of memory per input byte.
        """
        return self._with_scores(docs.select("doc_id", "text"), ["doc_id"])

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their columns."""
        scored = self._with_scores(
            docs.select("text", pack_row_without_text()), ["row", "text"]
        )
        return unpack_rows(scored.filter(col("score") < threshold))

    def _with_scores(self, texts: DataFrame, keep_columns: list[str]) -> DataFrame:
        lexicon = _Lexicon(self.insults)
        grammar = self.grammar
        calibration = self.calibration

        def score_batch(batch: pa.RecordBatch) -> Columns:
            words = _tokens(batch["text"])
            classes, weights = lexicon.read(words)
            classes[_find_unmatched_quotes(words, classes)] = PAUSE
            clauses = _find_clauses_with_cues(
                words, (classes == INSULT) | (classes == VIOLENCE)
            )
            quotes_before = np.searchsorted(
                np.flatnonzero(classes == QUOTE), clauses.values[clauses.offsets[:-1]]
            )
            clause_classes = Ragged(classes[clauses.values], clauses.offsets)
            evidence = grammar.score(
                clause_classes, weights[clauses.values], quotes_before % 2 == 1
            )
            stats = _aggregate_evidence(
                words, clauses.take(np.flatnonzero(evidence)), evidence[evidence > 0]
            )
            n_words = Ragged(
                (classes != QUOTE) & (classes != PAUSE), words.offsets
            ).sums()
            probability = calibration(_calibration_features(stats["evidence"], n_words))
            return {
                "score": probability * (stats["n_clauses"] > 0),
                "n_words": n_words,
                **stats,
            }

        schema = "score double, n_words long, n_clauses long, evidence double, worst_clause string"
        return map_slices(
            texts.withColumn("text", make_valid_utf8("text")),
            score_batch,
            schema,
            keep_columns,
        )


class _Lexicon:
    """Combines the built-in words and learned insults. A word in another built-in class is never an insult."""

    def __init__(self, insults: Mapping[str, float]):
        built_in = {
            word: word_class
            for word_class, words in WORDS_BY_CLASS.items()
            for word in words.split()
        }
        self._words = pa.array(list(built_in))
        self._classes = pa.array(list(built_in.values()), pa.int8())
        self._terms = pa.array(list(insults), pa.string())
        self._weights = pa.array(list(insults.values()), pa.float64())

    def read(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Look up the class and weight of each word."""
        codes, vocab = words.coded()
        word_ids, terms = _expand_with_stems(vocab)
        weights = np.zeros(len(vocab))
        np.maximum.at(
            weights,
            word_ids,
            self._weights.take(pc.index_in(terms, self._terms)).fill_null(0).to_numpy(),
        )
        classes = (
            self._classes.take(pc.index_in(terms[: len(vocab)], self._words))
            .fill_null(OTHER)
            .to_numpy()
        )
        weights = np.maximum(weights, _BUILT_IN_INSULT_WEIGHT * (classes == INSULT))
        classes = np.where((classes == OTHER) & (weights > 0), INSULT, classes)
        return classes[codes], np.where(classes == INSULT, weights, 1.0)[codes]


def _tokens(texts: pa.Array) -> TokenizedBatch:
    """Tokenize into lowercase words without punctuation. Quotation marks, commas and dashes become separate tokens."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), '["“”„«»]', ' " ')
    cleaned = pc.replace_substring_regex(cleaned, "[,–—]", " , ")
    cleaned = pc.replace_substring_regex(
        pc.replace_substring(cleaned, "’", "'"), r"[¡¿…\xA0]", " "
    )
    return TokenizedBatch(cleaned, word_bytes=_IS_WORD_BYTE)


def _expand_with_stems(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Return each term's source word index, and the terms: the words themselves followed by their stems."""
    words = pc.utf8_trim(words, "'")
    lengths = pc.utf8_length(words).to_numpy()
    word_ids = [np.flatnonzero(lengths > size) for size in _STEM_LENGTHS]
    stems = [
        pc.utf8_slice_codeunits(words.take(ids), 0, size)
        for size, ids in zip(_STEM_LENGTHS, word_ids)
    ]
    wildcard_terms = pc.binary_join_element_wise(pa.concat_arrays(stems), "*", "")
    return np.concatenate([np.arange(len(words)), *word_ids]), pa.concat_arrays(
        [words, wildcard_terms]
    )


def _segment_offsets(words: TokenizedBatch, is_delimiter: np.ndarray) -> np.ndarray:
    """Return the word offsets of the segments formed by splitting the texts on delimiter bytes."""
    return np.union1d(
        words.offsets,
        np.searchsorted(
            words.starts, np.flatnonzero(is_delimiter.take(words.texts.values))
        ),
    )


def _find_unmatched_quotes(words: TokenizedBatch, classes: np.ndarray) -> np.ndarray:
    """Return the indices of quotation marks left unpaired within their line. These do not open a quotation."""
    quotes = np.flatnonzero(classes == QUOTE)
    quotes_before = np.searchsorted(quotes, _segment_offsets(words, _IS_LINE_END))
    return quotes[quotes_before[1:][np.diff(quotes_before) % 2 == 1] - 1]


def _find_clauses_with_cues(words: TokenizedBatch, is_cue: np.ndarray) -> Ragged:
    """Return the word indices of each clause that contains a cue word. Only these clauses can contain an attack."""
    offsets = _segment_offsets(words, _IS_CLAUSE_END)
    return Ragged(np.arange(len(words)), offsets).take(
        np.flatnonzero(Ragged(is_cue, offsets).sums())
    )


def _aggregate_evidence(
    words: TokenizedBatch, clauses: Ragged, evidence: np.ndarray
) -> Columns:
    first_word = clauses.values[clauses.offsets[:-1]]
    last_word = clauses.values[clauses.offsets[1:] - 1]
    row = np.searchsorted(words.offsets, first_word, side="right") - 1
    order = np.lexsort([-evidence, row])
    worst_clauses = [None] * len(words.counts)
    for clause in order[run_start_mask(row[order])]:
        clause_bytes = words.texts.values[
            words.starts[first_word[clause]] : words.ends[last_word[clause]]
        ]
        worst_clauses[row[clause]] = clause_bytes.tobytes().decode()
    return {
        "n_clauses": np.bincount(row, minlength=len(worst_clauses)),
        "evidence": np.bincount(row, evidence, len(worst_clauses)),
        "worst_clause": worst_clauses,
    }


def _calibration_features(
    evidence: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Return the log-scaled calibration features: total evidence and evidence per hundred words."""
    return [np.log1p(evidence), np.log1p(100 * evidence / np.maximum(n_words, 100))]


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the row and vocabulary indices of each distinct (text, word) pair, along with the vocabulary."""
    words = _tokens(texts)
    codes, vocab = words.coded()
    pairs = np.sort(parent_indices(words.counts) << 32 | codes)
    return *np.divmod(pairs[run_start_mask(pairs)], 2**32), vocab


def _select_predictive_terms(
    examples: DataFrame, config: LexiconTrainingConfig, folder: str
) -> DataFrame:
    """For each ``left_out`` fold, return each ``term`` selected by the other toxic examples, with its ``precision``.

    Each example contributes at most ``config.votes`` terms, however many meet the precision threshold.
    """

    def count_terms(batch: pa.RecordBatch) -> Columns:
        rows, codes, vocab = _distinct_words(batch["text"])
        word_ids, terms = _expand_with_stems(vocab)
        encoded = terms.dictionary_encode()
        bucket = 2 * batch["fold"].to_numpy() + (batch["toxic"].to_numpy() == 1)
        per_word = np.bincount(
            bucket[rows] * len(vocab) + codes, minlength=len(count_cols) * len(vocab)
        )
        per_term = (
            np.bincount(encoded.indices.to_numpy(), freq[word_ids])
            for freq in np.split(per_word, len(count_cols))
        )
        return {"term": encoded.dictionary, **dict(zip(count_cols, per_term))}

    def explode_terms(batch: pa.RecordBatch) -> Columns:
        rows, codes, vocab = _distinct_words(batch["text"])
        word_ids, terms = _expand_with_stems(vocab)
        term_ids = Ragged(
            np.argsort(word_ids), lengths_to_offsets(np.bincount(word_ids))
        ).take(codes)
        pair_ids = parent_indices(term_ids.lengths)
        example_columns = {
            name: batch[name].take(rows[pair_ids]) for name in ("key", "fold")
        }
        return {
            **example_columns,
            "word": codes[pair_ids],
            "term": terms.take(term_ids.values),
        }

    def build_precision_expr(held_out: int) -> str:
        folds = [fold for fold in range(config.folds) if fold != held_out]
        z = config.deviations
        toxic, clean = (
            total([f"{label}_{fold}" for fold in folds]) for label in ("toxic", "clean")
        )
        spread = f"sqrt(try_divide({toxic} * {clean}, {toxic} + {clean}) + {z**2 / 4})"
        lower_bound = (
            f"({toxic} + {z**2 / 2} - {z} * {spread}) / ({toxic} + {clean} + {z**2})"
        )
        # Measure precision relative to the base rate; otherwise any word looks predictive when most examples are toxic.
        base_rate = sum(sizes[fold, 1] for fold in folds) / max(
            sum(sizes[fold, 0] + sizes[fold, 1] for fold in folds), 1
        )
        return (
            f"try_divide({lower_bound} - {double(base_rate)}, {double(1 - base_rate)})"
        )

    count_cols = [
        f"{label}_{fold}"
        for fold in range(config.folds)
        for label in ("clean", "toxic")
    ]
    sizes = Counter(
        {
            row[:2]: row[2]
            for row in examples.groupBy("fold", col("toxic") == 1).count().collect()
        }
    )
    counts = map_slices(
        examples,
        count_terms,
        ", ".join(["term string", *(f"{name} double" for name in count_cols)]),
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    precision_exprs = ", ".join(map(build_precision_expr, range(config.folds + 1)))
    scored_terms = counts.selectExpr(
        "term", f"posexplode(array({precision_exprs})) AS (left_out, precision)"
    )
    candidates = stage(
        scored_terms.filter(col("precision") >= config.least_precision), folder
    )

    doc_terms = map_slices(
        examples.filter("toxic = 1"),
        explode_terms,
        "key long, fold long, word long, term string",
    )
    best_term = F.max(struct("precision", length("term"), "term")).alias("merit")
    words = (
        doc_terms.join(candidates, "term")
        .filter("fold != left_out")
        .groupBy("left_out", "key", "word")
        .agg(best_term)
    )
    rank = row_number().over(
        Window.partitionBy("left_out", "key").orderBy(desc("merit"))
    )
    top_words = words.withColumn("place", rank).filter(col("place") <= config.votes)
    return top_words.select("left_out", "merit.term", "merit.precision").distinct()
