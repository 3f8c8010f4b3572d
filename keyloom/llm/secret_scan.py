"""Detect and redact credentials with regexes and character-level Markov models, using only Spark expressions.

Regexes match secrets with a recognizable format. To catch the rest, every long token is scored by two Markov chains,
one trained on random strings and one on ordinary identifiers, and classified by the likelihood ratio.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    explode_outer,
    expr,
    get,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    sort_array,
    split_part,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from keyloom.llm.columns import (
    constant_array,
    let,
    find_regex_matches,
    redact,
    text_of,
    unused_name,
)
from keyloom.llm.sampling import sample_by_hash

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Match a value of six or more characters assigned to a sensitive name, an AWS access key ID, and a long hex string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_STRING = "[0-9a-f]{24,}"

# Token characters, grouped by class. Character codes start at 1 in this order; 0 is the start-of-token state.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CLASS_WEIGHT = 0.3


def _transition_ids(token: Column, prev_code: Column) -> Column:
    """Return a token's transition ids, starting from ``prev_code``. Characters outside the alphabet are skipped."""
    characters = regexp_extract_all(token, lit(_TOKEN_CHARACTER), 0)
    return let(
        transform(characters, lambda character: instr(lit(_ALPHABET), character)),
        lambda codes: transform(
            codes,
            lambda code, index: coalesce(get(codes, index - 1), prev_code)
            * len(_ALPHABET)
            + code
            - 1,
        ),
    )


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios, in bits, of random strings versus identifiers.

    A token of at least ``min_length`` characters is classified as a secret if its ratios sum to at least ``min_bits``.
    The default requires odds of a million to one, because nearly all long tokens are not secrets.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 20.0

    def bits(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio. Scoring in chunks limits memory use on multi-megabyte tokens."""

        def make_state(bits: Column, last_code: Column) -> Column:
            return struct(bits.alias("bits"), last_code.alias("last"))

        def sum_log_ratios(log_ratios: Column) -> Column:
            def add_chunk(state: Column, chunk: Column) -> Column:
                transitions = _transition_ids(chunk, state["last"])
                bits = aggregate(
                    transitions, state["bits"], lambda acc, x: acc + get(log_ratios, x)
                )
                return make_state(bits, instr(lit(_ALPHABET), substring(chunk, -1, 1)))

            chunks = regexp_extract_all(token, lit(_TOKEN_CHARACTER + "{1,4096}"), 0)
            return aggregate(chunks, make_state(lit(0.0), lit(0)), add_chunk)["bits"]

        return let(constant_array(self.log_ratios), sum_log_ratios)


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train on the transition counts of any number of ``token`` and ``is_random`` rows. Rows with a null are ignored.

    Each chain is smoothed by interpolating with a character-class model, so an unseen bigram is not treated as
    evidence. With no samples the two chains are identical, and no token is classified as a secret.
    """
    alphabet_size = len(_ALPHABET)
    observed = samples.select(
        col("is_random").cast("boolean"),
        explode_outer(_transition_ids(col("token"), lit(0))).alias("step"),
    )
    all_transitions = samples.sparkSession.range(
        (alphabet_size + 1) * alphabet_size, numPartitions=1
    )
    pseudocounts = all_transitions.select(explode(lit([False, True])), "id")
    class_ids = lit(
        [
            -1,
            *(
                class_id
                for class_id, characters in enumerate(_CHARACTER_CLASSES)
                for _ in characters
            ),
        ]
    )
    prev_code = expr(f"int(step DIV {alphabet_size})")
    next_code = expr(f"int(step % {alphabet_size} + 1)")
    counts = observed.dropna().union(pseudocounts).groupBy("is_random", "step").count()
    counts = counts.withColumns(
        {
            "before": prev_code,
            "from": get(class_ids, prev_code),
            "to": get(class_ids, next_code),
        }
    )

    def agg_over(measure: Column, *partition_columns: str) -> Column:
        return measure.over(Window.partitionBy("is_random", *partition_columns))

    char_prob = col("count") / agg_over(F.sum("count"), "before")
    class_prob = agg_over(avg("count"), "from", "to") / agg_over(F.sum("count"), "from")
    bits = log2((1 - _CLASS_WEIGHT) * char_prob + _CLASS_WEIGHT * class_prob) * when(
        col("is_random"), 1
    ).otherwise(-1)
    log_ratios = (
        counts.repartition(1)
        .withColumn("bits", bits)
        .groupBy("step")
        .agg(F.round(F.sum("bits"), 4))
    )
    return SecretModel(tuple(ratio for _, ratio in sorted(log_ratios.collect())))


def generate_training_samples(
    docs: DataFrame, *, max_documents: int = 300, text_column: str = "text"
) -> DataFrame:
    """Generate synthetic labelled samples from the words in up to ``max_documents`` texts of an unlabelled corpus.

    Identifiers combine corpus words in common naming styles, so the model learns the corpus's languages. Random
    strings are digests of the same words in common key encodings.
    """
    texts = sample_by_hash(
        docs.select(text_of(text_column).alias("text")), max_documents
    ).repartition("text")
    word_regex = "(?<![A-Za-z0-9])[A-Za-z][a-z]{1,29}(?![A-Za-z0-9])"
    pairs = texts.select(
        explode(regexp_extract_all("text", lit(f"{word_regex} {word_regex}"), 0)).alias(
            "pair"
        )
    )
    pair, digest = col("pair"), sha2("pair", 256)
    first, second = (split_part(pair, lit(" "), lit(part)) for part in (1, 2))
    digits = crc32(pair).cast("string")
    encoded = base64(unhex(digest))
    identifiers = [
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second), initcap(first)),
        concat_ws("_", first, second),
        concat_ws("-", first, second),
        concat_ws("/", lit(""), first, initcap(second)),
        upper(concat_ws("_", first, second)),
        concat_ws("_", first, substring(digits, 2, 4), second),
        concat(first, substring(digits, 2, 2), lit("/"), second),
        concat_ws(
            "-",
            substring(digits, 2, 4),
            substring(digits, 6, 2),
            concat_ws("/", digits, digits),
        ),
        concat(
            first, repeat(substring(lit("-_+/"), pmod(F.hash(first), lit(4)) + 1, 1), 8)
        ),
    ]
    random_strings = [
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/", "-_"),
        translate(encoded, "+/", ""),
        regexp_replace(encoded, "[^A-Z0-9]", ""),
        regexp_replace(encoded, "[^a-z0-9]", ""),
    ]
    tokens = (
        get(array(*styles), pmod(F.hash(pair), lit(len(styles))))
        for styles in (identifiers, random_strings)
    )
    labelled = pairs.select(posexplode(array(*tokens)).alias("is_random", "token"))
    return labelled.select("token", col("is_random").cast("boolean"))


def find_secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in a text, sorted by start and then ``KINDS`` order.

    Spans of the same kind never overlap, but spans of different kinds may. A null or empty text has no spans.
    """
    detectors = [
        (
            _ASSIGNMENT,
            lambda value: length(regexp_extract(value, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH,
        ),
        (_ACCESS_KEY, isnotnull),
        (_HEX_STRING, isnotnull),
        (
            f"{_TOKEN_CHARACTER}{{{model.min_length},}}",
            lambda value: model.bits(value) >= model.min_bits,
        ),
    ]

    def run_detector(content: Column, kind_index: int) -> Column:
        pattern, is_secret = detectors[kind_index]
        matches = F.filter(
            find_regex_matches(content, pattern), lambda match: is_secret(match.value)
        )
        return transform(
            matches, lambda match: array(match.start, lit(kind_index), match.end)
        )

    spans = let(
        text_of(text),
        lambda content: concat(*(run_detector(content, i) for i in range(len(KINDS)))),
    )
    kind_names = lit(list(KINDS))
    return transform(
        sort_array(spans),
        lambda span: struct(
            get(kind_names, span[1]).alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        ),
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column computed by ``find_secret_spans``, without a shuffle."""
    return docs.withColumn("secrets", find_secret_spans(text_column, model))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    marker: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace every secret with ``marker``, keeping all rows. Null, empty and secret-free texts are unchanged."""
    spans_column = unused_name("secrets")
    with_spans = docs.withColumn(spans_column, find_secret_spans(text_column, model))
    return with_spans.withColumn(
        text_column, redact(text_column, col(spans_column), marker)
    ).drop(spans_column)
