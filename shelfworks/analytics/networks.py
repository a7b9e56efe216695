"""Graph analytics on co-authorship and on customer accounts that share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, expr, lit

from shelfworks.analytics.facts import get_known_author_links
from shelfworks.functions.text import email_key, phone_key
from shelfworks.operators.components import group_linked_nodes
from shelfworks.operators.joins import skew_join
from shelfworks.operators.partners import CooccurrenceIndex
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop

DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 5


def coauthor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group authors into the connected components of the co-authorship graph."""
    shop = open_shop(spark, source)
    links = materialize(get_known_author_links(shop))
    coauthor_counts = (
        CooccurrenceIndex(links, item="author_id", group="isbn")
        .counts()
        .toDF("author_id", "coauthors")
    )
    components = group_linked_nodes(shop.authors(), links, node="author_id", via="isbn")
    return components.join(coauthor_counts, "author_id", "left").fillna(
        {"coauthors": 0}
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve customer identities by transitively linking accounts on email or phone number."""
    shop = open_shop(spark, source)
    # Email keys contain an @ and phone keys contain only digits, so they cannot collide.
    contact_keys = array_compact(array(email_key("email"), phone_key("phone")))
    links = shop.delivered("customers").select(
        col("id").alias("customer_id"), explode(contact_keys).alias("contact")
    )
    return group_linked_nodes(
        shop.customers(), links, node="customer_id", via="contact"
    )


def coauthor_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the co-authorship graph, weighting edges by shared book count.

    Scores propagate over the bipartite author-book graph to avoid generating author pairs. Each
    author contributes ``score / weight`` to each of their books and receives each book's total.
    Those totals include the author's own contributions, which a negatively weighted self-loop
    subtracts. Each iteration is therefore linear in the number of book-author links, even for
    anthologies with many authors.
    """
    links = get_known_author_links(open_shop(spark, source))
    coauthor_counts = (
        links.groupBy("isbn").agg((count("*") - 1).alias("others")).filter("others > 0")
    )
    links = materialize(skew_join(links, coauthor_counts, "isbn"))
    author_weights = links.groupBy("author_id").agg(
        F.sum("others").alias("weight"), count("*").alias("books")
    )
    book_edges = skew_join(links, author_weights, "author_id").selectExpr(
        "author_id", "weight", "concat('book ', isbn) AS pool", "1L AS draw"
    )
    self_loops = author_weights.selectExpr(
        "author_id", "weight", "concat('author ', author_id) AS pool", "-books AS draw"
    )
    edges = materialize(book_edges.unionByName(self_loops))

    nodes = edges.filter("draw < 0").select("author_id")
    num_nodes = max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    contribution_sum = F.sum(expr("score / weight")).alias("paid_in")
    new_score = (
        (1 - DAMPING) / num_nodes + DAMPING * F.sum(expr("paid_in * draw"))
    ).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = (
            skew_join(edges, scores, "author_id").groupBy("pool").agg(contribution_sum)
        )
        scores = (
            skew_join(edges, contributions, "pool").groupBy("author_id").agg(new_score)
        )
    return scores
