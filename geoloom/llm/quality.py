"""Quality filtering with a fixed rule and a learned decision list, in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions.expressions import literal, named_struct
from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.llm.decision_list import DecisionList, learn_decision_list
from geoloom.llm.expressions import WORD_PATTERN, with_struct_fields
from geoloom.llm.samples import labelled_sample

MAX_EXAMPLES = 20_000

# Reject documents with too few words or mostly repeated words, regardless of their labels.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_UPPERCASE_PATTERN = literal(r"\p{Lu}")
_NEW_LINE = literal("\n")

# Ratio features available to the rules, in addition to the word count.
RATIOS = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``RATIOS`` and these counts over the full ``text``. Null text is treated as empty.

    * ``n_words``: words, and ``word_chars``: code points in those words;
    * ``n_symbols``: characters in ``#*$%&|<>``, and ``n_capitals``: upper-case letters;
    * ``n_lines``: lines containing a word, and ``n_dup_lines``: duplicates of an earlier one;
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, {_SYMBOL_PATTERN})",
        "n_capitals": f"regexp_count(body, {_UPPERCASE_PATTERN})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_repeated_words_expr('words')})",
    }
    counts_struct = _let(
        named_struct({name: f"bigint({expr})" for name, expr in count_exprs.items()}),
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {WORD_PATTERN}, 0)",
        lines=f"filter(split(body, {_NEW_LINE}), line -> line RLIKE {WORD_PATTERN})",
    )
    ratios = {name: F.expr(ratio) for name, ratio in RATIOS.items()}
    return with_struct_fields(documents, F.expr(counts_struct)).withColumns(ratios)


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    base_rule: str = BASE_RULE,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> DecisionList:
    """Learn rules that reject the documents whose ``quality`` in ``labels`` is 0.

    Trains on the statistics of at most ``max_examples`` labelled documents. ``base_rule`` is
    applied first, so documents it rejects are excluded from training. Null labels are ignored.
    No rules are learned unless both classes are present.
    """
    examples = labelled_sample(documents, labels, ["quality"], max_examples, seed)
    training_set = with_statistics(examples).filter(f"NOT ({base_rule})")
    return learn_decision_list(
        training_set, ["n_words", *RATIOS], "quality = 0", seed=seed
    )


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, base_rule: str = BASE_RULE
) -> DataFrame:
    """Add the statistics, ``base_failed``, the first learned ``rule`` that rejects, and ``kept``.

    ``base_failed`` flags texts rejected by ``base_rule``, which by default include null and empty
    texts. Rows are evaluated independently, without a shuffle, so duplicates are preserved and null
    ids are allowed. Added columns replace those of the same name; all others pass through.
    """
    return (
        with_statistics(documents)
        .withColumns(
            {"base_failed": F.expr(base_rule), "rule": F.expr(rules.first_match())}
        )
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def _let(expr: str, **bindings: str) -> str:
    """Wrap ``expr`` in let ``bindings``, each evaluated once however often a lambda uses it."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr


def _repeated_words_expr(words: str) -> str:
    """Build a SQL expression that counts the words in repeated trigrams.

    Sorting the "word word word position" entries makes duplicate trigrams adjacent.
    """
    entry = f"concat_ws(' ', {words}[i], {words}[i + 1], {words}[i + 2], string(i))"
    return _let(
        "size(array_distinct(flatten(transform(starts, i -> array(i, i + 1, i + 2)))))",
        entries=f"sort_array(transform(sequence(0, size({words}) - 3), i -> {entry}))",
        windows="transform(entries, entry -> substring_index(entry, ' ', 3))",
        repeats="filter(sequence(1, size(windows) - 1), i -> windows[i] = windows[i - 1])",
        twins="array_union(repeats, transform(repeats, i -> i - 1))",
        starts="transform(twins, i -> int(substring_index(entries[i], ' ', -1)))",
    )
