"""Distinguish random keys from words, names, paths and slugs using character bigrams.

Words can have as many distinct characters as keys, so entropy alone cannot separate them. However, words use a small
set of letter bigrams, and their digits tend to be contiguous.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    when,
)

# The most common English letter bigrams. They account for 90% of the bigrams in words and 25% of those in keys.
COMMON_BIGRAMS = """
    ab ac ad ag ai al am an ap ar as at ba be bi bl bo bu ca ce ch ci ck cl co cr ct cu da de di do ds du
    ea ec ed ee ef eg el em en ep er es et ev ew ex fe ff fi fl fo fr fu ge gi gr gs ha he hi ho
    ia ib ic id ie if ig il im in io ip ir is it iv iz ke la ld le li ll lo ls lt lu ly ma me mi mo mp
    na nc nd ne nf ng ni no ns nt nu nv ob oc od ol om on oo op or os ot ou ov ow pa pe pi pl po pp pr pt pu qu
    ra rc rd re rg ri rm rn ro rr rs rt ru ry sa sc se sh si so sp ss st su ta tc te th ti tl to tr ts tt tu ty
    ua ub uc ue ul um un up ur us ut va ve vi wa wi xp xt yp ze
""".split()

# Approximate evidence, in bits, that a bigram comes from a random key. The first matching pattern applies.
BIGRAM_WEIGHTS = (
    (r"[+/_-]|[0-9]{2}", -1),
    (r"[0-9]", 3),
    (r"[a-z][A-Z]", 2),
    (f"(?i){'|'.join(COMMON_BIGRAMS)}", -2),
    (r"", 2),
)

# Minimum score for a substring to count as a key, and the penalty for each end of the string that it excludes.
KEY_EVIDENCE, CUT_EVIDENCE = 4, 9


def is_gibberish(text: Column) -> Column:
    """Check whether ``text`` or any substring, such as the end of a path, scores as a random key.

    The scan tracks the best score of a substring ending at the current bigram, and stops updating once it qualifies.
    """
    early_stop_score = KEY_EVIDENCE + CUT_EVIDENCE

    def update_score(best_score: Column, bigram: Column) -> Column:
        weight = coalesce(
            *(when(bigram.rlike(pattern), bits) for pattern, bits in BIGRAM_WEIGHTS)
        )
        return when(best_score >= early_stop_score, best_score).otherwise(
            greatest(best_score + weight, lit(-CUT_EVIDENCE))
        )

    return (
        aggregate(regexp_extract_all(text, lit(r"(?s)(?=(..))")), lit(0), update_score)
        >= KEY_EVIDENCE
    )
