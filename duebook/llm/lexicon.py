"""Toxicity lexicons: a static word list and a lexicon learned from labelled texts.

A learned term is either a whole word or a stem with a trailing ``*``. Stems let a few examples
generalize to all forms of a word. A term is counted once per distinct matching word in a text.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import runs
from duebook.llm.batches import iter_batch_slices
from duebook.llm.scratch import MaterializeFunction
from duebook.llm.words import Words, split_normalized_words, translate_bytes

NUM_FOLDS = 5

# Common English insults and profanity.
INSULTS = (
    """asshole bastard bitch bullshit clown cretin dickhead disgusting dumb dumbass fuck
    fucker fucking idiot idiotic imbecile jackass jerk loser moron moronic motherfucker pathetic
    scum scumbag shithead slut stupid trash whore worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    """you your yours yourself dich dir dein deine euch tu toi vous votre tú usted
    ustedes vosotros""".split()
)

# Leetspeak digits and symbols, mapped to the letters they replace in obfuscated words.
_DIGIT_LETTERS = bytes.maketrans(b"013457", b"oieast")
_SYMBOL_LETTERS = {"@": "a", "$": "s"}
_STEM_LENGTHS = range(3, 8)
_MAX_FORMS = 5
_MIN_TEXTS = 2
_MIN_SHARE = 0.6
_MIN_EVIDENCE = 10.0


def deobfuscate_words(texts: pa.Array) -> Words:
    """Split texts into normalized words, decoding leetspeak such as ``1d10t`` and ``$cum``."""
    for symbol, letter in _SYMBOL_LETTERS.items():
        texts = pc.replace_substring_regex(texts, rf"[{symbol}]\b", letter)
    return split_normalized_words(translate_bytes(texts, _DIGIT_LETTERS))


def lexicon_masks(vocabulary: pa.Array, lexicon: Mapping[str, int]) -> list[np.ndarray]:
    """Return each vocabulary entry's lexicon membership bitmasks, by whole word and by any stem."""
    terms = pa.array(lexicon, pa.string())
    masks = np.array([*lexicon.values(), 0], np.uint8)
    matched_masks = [
        masks[pc.index_in(column, terms).fill_null(len(terms)).to_numpy()]
        for column in _term_columns(vocabulary)
    ]
    return [matched_masks[0], np.bitwise_or.reduce(matched_masks[1:])]


def learn_lexicon(
    examples: DataFrame, max_terms: int, materialize: MaterializeFunction
) -> dict[str, int]:
    """Learn terms that indicate toxicity from examples with ``text``, ``label`` and ``fold``.

    Each term maps to a bitmask. Bit ``f`` is set if the term is selected with fold ``f`` held out,
    and bit ``NUM_FOLDS`` if it is selected using all folds. This lets each example's features come
    from an out-of-fold lexicon.
    """
    schema = "term string, fold int, toxic_texts bigint, toxic bigint, seen bigint"
    counts = examples.select("text", "label", "fold").mapInArrow(_count_terms, schema)
    out_of_fold_sums = [
        F.sum(F.when(F.col("fold") != fold, F.col(name)).otherwise(0)).alias(
            f"{name}_{fold}"
        )
        for name in ("toxic_texts", "toxic", "seen")
        for fold in range(NUM_FOLDS + 1)
    ]
    term_stats = materialize(counts.groupBy("term").agg(*out_of_fold_sums), "terms")
    toxic_count, total_count = term_stats.agg(
        F.sum(f"toxic_{NUM_FOLDS}"), F.sum(f"seen_{NUM_FOLDS}")
    ).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    mask = sum(
        _is_toxic_term(fold, base_rate).cast("int") * 2**fold
        for fold in range(NUM_FOLDS + 1)
    )
    ranked_terms = term_stats.filter(mask > 0).orderBy(
        _evidence(NUM_FOLDS, base_rate).desc(), "term"
    )
    return dict(ranked_terms.select("term", mask).take(max_terms))


def _smoothed_toxic_rate(fold: int) -> Column:
    return (F.col(f"toxic_{fold}") + 0.01) / (F.col(f"seen_{fold}") + 0.02)


def _evidence(fold: int, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the overall base rate."""
    rate = _smoothed_toxic_rate(fold)
    toxic_component = rate * F.log(rate / base_rate)
    return F.col(f"seen_{fold}") * (
        toxic_component + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )


def _is_toxic_term(fold: int, base_rate: float) -> Column:
    return (
        (F.col(f"toxic_texts_{fold}") >= _MIN_TEXTS)
        & (_smoothed_toxic_rate(fold) >= base_rate + (1 - base_rate) * _MIN_SHARE)
        & (_evidence(fold, base_rate) >= _MIN_EVIDENCE)
    )


def _term_columns(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary, then one stem array per length, null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            pc.if_else(pc.greater(lengths, length), "*", None),
            "",
        )
        for length in _STEM_LENGTHS
    ]
    return [vocabulary, *stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        words = deobfuscate_words(batch["text"])
        vocabulary, word_codes = words.dictionary()
        word_codes, text_indices, _ = _distinct_pairs(
            word_codes, words.owners, len(batch)
        )
        columns = _term_columns(vocabulary)
        terms = pa.concat_arrays(columns).dictionary_encode()
        codes = (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(columns), -1)[:, word_codes]
        )
        text_indices = np.broadcast_to(text_indices, codes.shape)[codes >= 0]
        codes, text_indices, form_counts = _distinct_pairs(
            codes[codes >= 0], text_indices, len(batch)
        )
        is_toxic = batch["label"].to_numpy().astype(np.int64)[text_indices]
        capped_counts = np.minimum(form_counts, _MAX_FORMS)
        counts = {
            "toxic_texts": is_toxic,
            "toxic": is_toxic * capped_counts,
            "seen": capped_counts,
        }
        table = pa.table(
            {"code": codes, "fold": batch["fold"].take(text_indices), **counts}
        )
        groups = table.group_by(["code", "fold"], use_threads=False)
        totals = groups.aggregate([(name, "sum") for name in counts])
        key_columns = {
            "term": terms.dictionary.take(totals["code"]),
            "fold": totals["fold"],
        }
        yield from pa.table(
            key_columns | {name: totals[f"{name}_sum"] for name in counts}
        ).to_batches()


def _distinct_pairs(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (code, text index) pairs and their occurrence counts."""
    pairs = np.sort(codes.astype(np.int64) * n_texts + text_indices)
    run_starts, counts = runs(pairs)
    return *np.divmod(pairs[run_starts], n_texts), counts
