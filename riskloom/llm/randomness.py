"""Classification of strings as random or ordinary using two character-level Markov models."""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    initcap,
    instr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from riskloom.llm.arrays import indices, bind_once
from riskloom.llm.sampling import bounded_sample

# The last class is a single placeholder for all out-of-alphabet characters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
    "?",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = [char_class for char_class in _CHAR_CLASSES for _ in char_class]
_N_STATES = len(_ALPHABET)

# Interpolation weight of the character-class estimate in each transition probability.
_CLASS_WEIGHT = 0.2

# Common words in code identifiers, which a model trained only on prose would miss.
CODE_WORDS = """
    abstract access account adapter address admin api application array async auth backup base
    batch block body buffer build button cache callback change check class client column command
    component config connection content context control count create current customer data debug
    default delete device directory display document download element empty error event exception
    export factory field file filter find first format function get global group handler header
    helper http image import index input instance interface item java job json key label layout
    length level library limit list load lock log manager map max message method model module name
    network next node null number object offset option order output package page parse password
    path payment policy process project property provider public query queue read record remove
    request resource response result row save schema search service session set size source start
    state status stream string system table task test text thread timeout token type update url
    user util validate value version view window work write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character transition t: ln P(t | random) - ln P(t | ordinary)."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on the transition counts in ``samples``, with ``text`` and a boolean ``is_random``.

        Rows with a null are skipped. With no samples both models are equal and every ratio is 0.
        """
        transitions = samples.filter(col("is_random").isNotNull()).select(
            "is_random", explode(_encode_transitions(col("text"))).alias("step")
        )
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][divmod(transition, _N_STATES)] = count
        p_random = _estimate_transition_probabilities(counts[True])
        p_ordinary = _estimate_transition_probabilities(counts[False])
        # Score repeated characters as neutral; otherwise padding would look random.
        return cls(
            tuple(
                (
                    0.0
                    if pair[0] == pair[1]
                    else math.log(p_random[pair] / p_ordinary[pair])
                )
                for pair in product(range(_N_STATES), repeat=2)
            )
        )

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return ln P(text | random) - ln P(text | ordinary)."""
        # One literal, constant-folded into an array, is far cheaper to plan than thousands.
        ratios_csv = lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios))
        ratios = split(ratios_csv, ",").cast("array<double>")
        return aggregate(
            _encode_transitions(text),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 300, n_synthetic: int = 20_000
) -> DataFrame:
    """Generate training samples for :meth:`RandomnessModel.fit` from an unlabelled corpus.

    Ordinary samples are identifiers in common naming styles. They are built from the words of at
    most ``max_documents`` documents, so that the corpus's own long words are not flagged, plus
    ``n_synthetic`` more from :data:`CODE_WORDS`. Random samples are ``n_synthetic`` hash digests
    in common key encodings.
    """
    sampled_docs = bounded_sample(docs.select("doc_id", "text"), max_documents)
    phrases = regexp_extract_all("text", lit(r"\b[A-Za-z]+ [A-Za-z]+ [A-Za-z]+\b"), 0)
    seeds = docs.sparkSession.range(n_synthetic)
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    code_phrase = concat_ws(
        " ", *(_pick_element(vocabulary, F.hash("id", lit(n))) for n in range(3))
    )
    words = sampled_docs.select(explode(phrases).alias("words")).union(
        seeds.select(code_phrase)
    )
    ordinary_samples = words.select(_generate_identifier(lower("words")), lit(False))
    random_samples = seeds.select(_generate_random_key(col("id")), lit(True))
    return ordinary_samples.union(random_samples).toDF("text", "is_random")


def _encode_transitions(text: Column) -> Column:
    """Encode each pair of adjacent characters as a transition index."""
    char_states = transform(
        split(text, ""),
        lambda char: pmod(instr(lit(_ALPHABET), char) - 1, lit(_N_STATES)),
    )
    return bind_once(
        char_states,
        lambda states: transform(
            indices(size(states) - 1), lambda i: states[i] * _N_STATES + states[i + 1]
        ),
    )


def _estimate_transition_probabilities(
    counts: Mapping[tuple[int, int], int],
) -> dict[tuple[int, int], float]:
    """Estimate P(next character | character), smoothed so unseen pairs have non-zero probability."""
    state_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        state_totals[src] += count
        class_pair_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]] += count
        class_totals[_CHAR_CLASS_BY_STATE[src]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_BY_STATE[src]
        dst_class = _CHAR_CLASS_BY_STATE[dst]
        class_prob = (class_pair_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES)
        )
        backoff_prob = class_prob / len(dst_class)
        bigram_prob = (counts.get((src, dst), 0) + backoff_prob) / (
            state_totals[src] + 1
        )
        return _CLASS_WEIGHT * backoff_prob + (1 - _CLASS_WEIGHT) * bigram_prob

    return {
        pair: estimate_probability(*pair)
        for pair in product(range(_N_STATES), repeat=2)
    }


def _pick_element(choices: Column, hash_value: Column) -> Column:
    return choices[pmod(hash_value, size(choices))]


def _generate_identifier(words: Column) -> Column:
    number = pmod(xxhash64(words), lit(1_000_000)).cast("string")

    def join_words(phrase: Column, separator: str) -> Column:
        return replace(phrase, lit(" "), lit(separator))

    styles = array(
        join_words(words, ""),
        join_words(words, "_"),
        join_words(words, "-"),
        join_words(initcap(words), ""),
        join_words(upper(words), "_"),
        join_words(concat_ws(" ", initcap(words), right(number, lit(2))), ""),
        join_words(concat_ws(" ", words, number), "/"),
        join_words(concat_ws(" ", number, right(number, lit(2)), words), "-"),
    )
    return _pick_element(styles, F.hash(words))


def _generate_random_key(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    encodings = array(
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )
    return _pick_element(encodings, F.hash(seed))
