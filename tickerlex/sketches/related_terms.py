"""Related terms, based on the approximate Jaccard similarity of their article sets.

Each term's articles are summarized by a theta sketch (Dasgupta et al., ICDT 2016), which retains
hashes below a threshold chosen to keep about `sketch_size` entries. All terms use the same hash
function, so sketch overlap is proportional to set overlap. Smaller sets are represented exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tickerlex.operators.pairs import frequent_member_pairs, with_item_values
from tickerlex.runtime.partitioning import broadcast_if_small
from tickerlex.runtime.scratch import materialize

# Gives a standard error of about 0.02 at a Jaccard similarity of 0.5.
SKETCH_SIZE = 2048
# Allows a margin of several standard errors for pairs with a true similarity of 0.5.
MIN_ESTIMATE = 0.4


def related_terms(
    headlines: DataFrame, min_urls: int = 5, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return term pairs whose URL sets have an estimated Jaccard similarity of at least 0.4.

    Each term must appear in at least `min_urls` URLs. `n_a` and `n_b` are the exact URL counts,
    and `est_jaccard` is the estimated similarity.
    """
    postings = headlines.selectExpr("xxhash64(url) AS basket", "explode(terms) AS item")
    postings = materialize(postings.distinct())
    doc_freqs = materialize(
        postings.groupBy("item").agg(count("*").alias("n")).filter(f"n >= {min_urls:d}")
    )
    below_threshold = f"basket / pow(2, 64) + 0.5 <= {sketch_size:d} / n"
    sketches = (
        postings.join(broadcast_if_small(doc_freqs), "item")
        .filter(below_threshold)
        .drop("n")
    )
    # Two sets of size n with Jaccard similarity s have an intersection of size 2ns / (1 + s).
    min_shared = math.ceil(round(2 * min_urls * MIN_ESTIMATE / (1 + MIN_ESTIMATE), 9))
    pairs = with_item_values(
        frequent_member_pairs(sketches, min_shared, MIN_ESTIMATE), doc_freqs, "n"
    )
    return (
        pairs.selectExpr(
            "*", f"greatest(greatest(n_a, n_b) / {sketch_size}, 1) AS scale"
        )
        .selectExpr("*", "least(n_shared * scale, n_a, n_b) AS n_both")
        .selectExpr("*", "n_both / (n_a + n_b - n_both) AS est_jaccard")
        .filter(f"est_jaccard >= {MIN_ESTIMATE}")
        .selectExpr("item_a AS term_a", "item_b AS term_b", "n_a", "n_b", "est_jaccard")
    )
