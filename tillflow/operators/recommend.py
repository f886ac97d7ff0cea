"""Categories to recommend to each user, from what was bought together.

A user's scores depend only on the set of categories they have bought. Users are
therefore grouped by that set first: similarities and scores are computed once per
distinct set and only then handed to its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.labels import count_spellings, preferred
from tillflow.session import materialize


def baskets(tx: DataFrame) -> DataFrame:
    """``user_id, basket``: the categories each user has bought, one spelling each, sorted.

    Rows without user or with a null or blank category are left out.
    """
    kept = tx.where(F.col("user_id").isNotNull()).select("user_id", "category")
    # A blank text has no letter, digit or sign outside white space.
    kept = kept.where(F.regexp_like("category", F.lit(r"(?U)\S")))
    spelled = preferred(count_spellings(kept, "category")).select(F.col("spelling").alias("category"), "label")
    bought = kept.distinct().join(spelled, "category")
    return bought.groupBy("user_id").agg(F.sort_array(F.collect_set("label")).alias("basket"))


def category_similarity(kinds: DataFrame) -> DataFrame:
    """``one, other, similarity`` of categories that some user has both bought.

    ``kinds`` has each distinct basket and its number of ``users``. The similarity is
    the number of users who bought both over the root of the product of buyers.
    """
    one = kinds.select(F.explode("basket").alias("one"), "basket", "users")
    both = one.select("one", F.explode("basket").alias("other"), "users")
    both = both.groupBy("one", "other").agg(F.sum("users").alias("users"))
    buyers = both.where("one = other")
    first = buyers.select("one", F.col("users").alias("n_one"))
    second = buyers.select("other", F.col("users").alias("n_other"))
    pairs = both.where("one != other").join(first, "one").join(second, "other")
    root = F.sqrt(F.col("n_one").cast("double") * F.col("n_other"))
    return pairs.select("one", "other", (F.col("users") / root).alias("similarity"))


def category_recommendations(tx: DataFrame) -> DataFrame:
    """``user_id, category, score`` for every category that a user has not bought.

    The score is the sum of the category's similarities to all that the user has
    bought; higher is better, and 0 means that nobody bought them together.
    """
    bought = materialize(baskets(tx), "baskets")
    kinds = materialize(bought.groupBy("basket").agg(F.count("*").alias("users")), "basket_kinds")
    every = kinds.select(F.explode("basket").alias("category")).agg(F.collect_set("category").alias("every"))
    missing = kinds.join(F.broadcast(every)).select("basket", F.explode(F.array_except("every", "basket")).alias("other"))
    likes = kinds.select("basket", F.explode("basket").alias("one")).join(category_similarity(kinds), "one")
    # Decimals add up the same in any order.
    scores = likes.groupBy("basket", "other").agg(F.sum(F.col("similarity").cast("decimal(28,18)")).alias("score"))
    scored = missing.join(scores, ["basket", "other"], "left")
    scored = scored.select("basket", F.col("other").alias("category"), F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    return bought.join(scored, "basket").select("user_id", "category", "score")
