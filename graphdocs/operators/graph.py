"""Graph jobs over redirects, page links and the class hierarchy.

Iterative jobs run as a driver loop of DataFrame joins until nothing changes.
Each step's state is written to the shared folder, so lineage stays short and
a lost executor costs one step.  Only counts reach the driver, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.operators import components
from graphdocs.operators.documents import field_of
from graphdocs.plans.tables import broadcast_if_small, fresh_folder, stored
from graphdocs.vocabulary import OWL_CLASS, OWL_THING, RDF_TYPE, REDIRECT, REDIRECT_PREDICATE, SUBCLASS_OF, WIKI_LINK_PREDICATE

BROADCAST_ALIASES = 200_000


def redirect_edges(dump_triples: DataFrame, feed_triples: DataFrame | None) -> DataFrame:
    """Distinct ``(alias, target)`` redirect edges with ``in_data`` and ``in_feed`` flags."""

    def edges(triples: DataFrame, flag: str) -> DataFrame:
        return (
            triples.where(F.col("pred") == REDIRECT_PREDICATE)
            .select(F.col("subj").alias("alias"), F.col("obj").alias("target"), F.lit(True).alias(flag))
        )

    data = edges(dump_triples, "in_data").withColumn("in_feed", F.lit(False))
    if feed_triples is None:
        both = data
    else:
        feed = edges(feed_triples, "in_feed").withColumn("in_data", F.lit(False))
        both = data.unionByName(feed)
    return both.groupBy("alias", "target").agg(F.max("in_data").alias("in_data"), F.max("in_feed").alias("in_feed"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow redirects from every alias to its final target: ``alias, final_target, hops, cycle``.

    Each alias follows its smallest target.  Pointer doubling: after round k
    every alias knows the IRI 2^k hops ahead (or its end), so chains of any
    length resolve in about log2(length) rounds.  A round that resolves
    nothing new proves that all finite chains are done (every suffix of a
    longer chain would have resolved), and what is left runs into a cycle.
    """
    nxt = edges.groupBy("alias").agg(F.min("target").alias("p"))
    has_next = nxt.select(F.col("alias").alias("p"), F.lit(True).alias("_more"))
    state = (
        nxt.join(has_next, "p", "left")
        .select("alias", "p", F.lit(1).alias("h"), F.col("_more").isNull().alias("done"))
        .checkpoint()
    )
    resolved = state.where("done").count()
    while True:
        ahead = state.select(
            F.col("alias").alias("p"), F.col("p").alias("p2"), F.col("h").alias("h2"), F.col("done").alias("d2")
        )
        active = state.where(~F.col("done")).join(ahead, "p", "left")
        stepped = active.select("alias", F.col("p2").alias("p"), (F.col("h") + F.col("h2")).alias("h"), F.col("d2").alias("done"))
        state = state.where("done").unionByName(stepped).checkpoint()
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "alias",
        F.when(F.col("done"), F.col("p")).alias("final_target"),
        F.when(F.col("done"), F.col("h")).cast("int").alias("hops"),
        (~F.col("done")).alias("cycle"),
    )


def canonical_triples(dump_triples: DataFrame, chains: DataFrame) -> DataFrame:
    """The triples with every alias replaced by the entity it finally leads to, and how many became one.

    Redirects themselves are left out.  Literals stay, even if they read like an alias.  A very common
    object is split over tasks by Spark's adaptive joins; few aliases are broadcast.
    """
    columns = ["subj", "pred", "obj", "object_is_iri", "lang", "datatype"]
    triples = dump_triples.where(F.col("pred") != REDIRECT_PREDICATE).withColumn("object_is_iri", ~F.col("literal")).select(columns).distinct()
    finals = broadcast_if_small(stored(chains.where("final_target IS NOT NULL").select("alias", "final_target"), "final-targets"), BROADCAST_ALIASES)
    subjects = finals.select(F.col("alias").alias("subj"), F.col("final_target").alias("new_subj"))
    objects = finals.select(F.col("alias").alias("obj"), F.col("final_target").alias("new_obj"), F.lit(True).alias("object_is_iri"))
    moved = triples.join(subjects, "subj", "left").join(objects, ["obj", "object_is_iri"], "left")
    renamed = moved.withColumns({"subj": F.coalesce("new_subj", "subj"), "obj": F.coalesce("new_obj", "obj")})
    return renamed.groupBy(columns).agg(F.count("*").alias("statements"))


def redirect_clusters(edges: DataFrame) -> DataFrame:
    """``iri, cluster, size``: each IRI of an undirected edge list with the smallest IRI of its component."""
    found = stored(components.connected_components(edges, "alias", "target"), "clusters")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("iri"), F.col("component").alias("cluster"), "size")


def dangling_redirects(edges: DataFrame, dump_triples: DataFrame) -> DataFrame:
    """Edges whose target has no strictly parsed statement and is no edge's alias."""
    subjects = dump_triples.select(F.col("subj").alias("target")).distinct()
    aliases = edges.select(F.col("alias").alias("target")).distinct()
    left = edges.join(subjects, "target", "left_anti").join(aliases, "target", "left_anti")
    source = F.when(F.col("in_data") & F.col("in_feed"), "both").when(F.col("in_data"), "data").otherwise("feed")
    return left.select("alias", "target", source.alias("source"))


def alias_collisions(aliases: DataFrame, dump_triples: DataFrame) -> DataFrame:
    """Feed aliases that are subjects of mapped, non-redirect dump statements: facts and fields."""
    facts = dump_triples.withColumn("field", field_of(F.col("pred"))).where(
        F.col("field").isNotNull() & (F.col("field") != REDIRECT)
    )
    hits = facts.join(aliases.select(F.col("alias").alias("subj")), "subj", "left_semi")
    return hits.groupBy(F.col("subj").alias("alias")).agg(
        F.count(F.lit(1)).alias("facts"), F.array_sort(F.collect_set("field")).alias("fields")
    )


def feed_data_overlap(edges: DataFrame, feed_triples: DataFrame) -> DataFrame:
    """Every redirect edge with where it occurs and whether its alias is a feed subject."""
    feed_subjects = feed_triples.select(F.col("subj").alias("alias"), F.lit(True).alias("alias_in_feed")).distinct()
    return edges.join(feed_subjects, "alias", "left").select(
        "alias", "target", "in_data", "in_feed", F.coalesce("alias_in_feed", F.lit(False)).alias("alias_in_feed")
    )


def attach_aliases(chains: DataFrame) -> DataFrame:
    """Per final target: the sorted distinct aliases leading to it and their number."""
    done = chains.where(F.col("final_target").isNotNull())
    return done.groupBy(F.col("final_target").alias("uri")).agg(
        F.array_sort(F.collect_set("alias")).alias("aliases")
    ).select("uri", "aliases", F.size("aliases").cast("bigint").alias("alias_count"))


# ---------------------------------------------------------------- class hierarchy


def subclass_edges(ontology_triples: DataFrame) -> DataFrame:
    """Distinct ``(sub, sup)`` subClassOf edges."""
    return (
        ontology_triples.where(F.col("pred") == SUBCLASS_OF)
        .select(F.col("subj").alias("sub"), F.col("obj").alias("sup"))
        .distinct()
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All ``(sub, sup)`` pairs joined by one or more edges, with the fewest ``steps``; cycles end by themselves.

    Each round joins the paths found so far end to end, so their length doubles.
    """
    paths = stored(edges.select("sub", "sup", F.lit(1).cast("bigint").alias("steps")).distinct(), "paths")
    last = None
    while (now := paths.agg(F.count("*"), F.sum("steps")).first()) != last:
        last = now
        onward = paths.select(F.col("sub").alias("sup"), F.col("sup").alias("end"), F.col("steps").alias("more"))
        longer = paths.join(onward, "sup").select("sub", F.col("end").alias("sup"), (F.col("steps") + F.col("more")).alias("steps"))
        paths = stored(paths.unionByName(longer).groupBy("sub", "sup").agg(F.min("steps").alias("steps")), "paths")
    return paths


def type_closure(documents: DataFrame, closure: DataFrame) -> DataFrame:
    """Each document's types and all their ancestors: ``uri, class, direct``."""
    direct = documents.select("uri", F.explode("type").alias("class")).distinct()
    inherited = direct.join(closure.withColumnRenamed("sub", "class"), "class").select("uri", F.col("sup").alias("class"))
    both = direct.withColumn("direct", F.lit(True)).unionByName(inherited.withColumn("direct", F.lit(False)))
    return both.groupBy("uri", "class").agg(F.max("direct").alias("direct"))


def class_depths(ontology_triples: DataFrame) -> DataFrame:
    """Per declared class: fewest edges to owl:Thing, number of ancestors, sorted direct parents."""
    classes = (
        ontology_triples.where((F.col("pred") == RDF_TYPE) & (F.col("obj") == OWL_CLASS))
        .select(F.col("subj").alias("class")).distinct()
    )
    edges = subclass_edges(ontology_triples)
    closure = transitive_closure(edges)
    depth = closure.where(F.col("sup") == OWL_THING).select(F.col("sub").alias("class"), F.col("steps").alias("depth"))
    if_root = F.when(F.col("class") == OWL_THING, 0).otherwise(F.col("depth"))
    ancestors = closure.where(F.col("sub") != F.col("sup")).groupBy(F.col("sub").alias("class")).agg(
        F.count(F.lit(1)).alias("ancestors")
    )
    parents = edges.groupBy(F.col("sub").alias("class")).agg(F.array_sort(F.collect_set("sup")).alias("parents"))
    return (
        classes.join(depth, "class", "left")
        .join(ancestors, "class", "left")
        .join(parents, "class", "left")
        .select(
            "class",
            if_root.cast("int").alias("depth"),
            F.coalesce("ancestors", F.lit(0)).cast("bigint").alias("ancestors"),
            F.coalesce("parents", F.array().cast("array<string>")).alias("parents"),
        )
    )


def class_entity_counts(closed_types: DataFrame) -> DataFrame:
    """Per class: entities having it, and those having it directly; each pair of the closure occurs once."""
    return closed_types.groupBy("class").agg(
        F.count("uri").alias("entities"), F.count_if("direct").alias("direct_entities")
    )


# ---------------------------------------------------------------- page links


def link_lines(dump_triples: DataFrame) -> DataFrame:
    """Distinct page-link statements with an IRI object."""
    return dump_triples.where((F.col("pred") == WIKI_LINK_PREDICATE) & ~F.col("literal"))


def inlink_counts(dump_triples: DataFrame) -> DataFrame:
    """Per linked IRI: distinct linking subjects and distinct link lines."""
    return link_lines(dump_triples).groupBy(F.col("obj").alias("uri")).agg(
        F.countDistinct("subj").alias("inlinks"), F.count(F.lit(1)).alias("links")
    )


def page_edges(dump_triples: DataFrame) -> DataFrame:
    """``src, dst``: distinct page links without self-links, written once."""
    edges = link_lines(dump_triples).select(F.col("subj").alias("src"), F.col("obj").alias("dst"))
    return stored(edges.where(F.col("src") != F.col("dst")).distinct(), "page-links")


def most_linked(dump_triples: DataFrame, pages: int = 10) -> list[str]:
    """The pages with the most inlinks, ties by uri."""
    return [r["uri"] for r in inlink_counts(dump_triples).orderBy(F.col("inlinks").desc(), "uri").limit(pages).collect()]


def link_distances(dump_triples: DataFrame, landmarks: list[str]) -> DataFrame:
    """``landmark, uri, distance``: the fewest links from each landmark to every page that it leads to.

    All landmarks search at once, one link further in each round.  Each round adds a folder to one table.
    """
    spark, edges = dump_triples.sparkSession, page_edges(dump_triples)
    folder, at = fresh_folder(spark, "distances"), 0
    reached = spark.createDataFrame([(page, page) for page in dict.fromkeys(landmarks)], "landmark STRING, uri STRING")
    while True:
        reached.write.parquet(f"{folder}/distance={at}")
        last = spark.read.schema("landmark STRING, uri STRING").parquet(f"{folder}/distance={at}")
        known = spark.read.schema("landmark STRING, uri STRING, distance INT").parquet(folder)
        if last.isEmpty():
            return known
        onward = edges.join(broadcast_if_small(last.withColumnRenamed("uri", "src"), BROADCAST_ALIASES), "src")
        reached = onward.select("landmark", F.col("dst").alias("uri")).distinct().join(known, ["landmark", "uri"], "left_anti")
        at += 1


def pagerank(dump_triples: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, rounds: int = 6) -> DataFrame:
    """PageRank over distinct page links without self-links: ``uri, rank, outdegree``.

    The share of pages without links is spread evenly, so it only scales the
    result: ranks grow from a constant 1 and are divided by their sum at the
    end.  Steps of ``rounds`` rounds run until no rank moves by more than
    ``tolerance`` of itself in a round; what is missing is then below
    ``tolerance * damping / (1 - damping)`` of it.
    """
    edges = page_edges(dump_triples)
    outdegree = edges.groupBy(F.col("src").alias("uri")).agg(F.count(F.lit(1)).alias("outdegree"))
    nodes = edges.select(F.col("src").alias("uri")).unionByName(edges.select(F.col("dst").alias("uri"))).distinct()
    nodes = stored(
        nodes.join(outdegree, "uri", "left").select("uri", F.coalesce("outdegree", F.lit(0)).cast("bigint").alias("outdegree")),
        "pages",
    )
    links = stored(
        edges.join(outdegree.withColumnRenamed("uri", "src"), "src").select("src", "dst", (F.lit(damping) / F.col("outdegree")).alias("part")),
        "page-links",
    )
    # Only pages that are linked to differ from 1, so the others need no row here.
    linked = stored(links.groupBy(F.col("dst").alias("uri")).agg((1 + F.sum("part")).alias("rank"), F.lit(1.0).alias("old")), "ranks")
    while (linked.agg(F.max(1 - F.col("old") / F.col("rank"))).first()[0] or 0.0) > tolerance:
        for _ in range(rounds):
            known = linked.select(F.col("uri").alias("src"), "rank")
            inflow = links.join(known, "src", "left").groupBy(F.col("dst").alias("uri")).agg(
                (1 + F.sum(F.col("part") * F.coalesce("rank", F.lit(1.0)))).alias("new")
            )
            linked = linked.select("uri", F.col("rank").alias("old")).join(inflow, "uri").select("uri", F.col("new").alias("rank"), "old")
        linked = stored(linked, "ranks")
    ranks = nodes.join(linked, "uri", "left").select("uri", F.coalesce("rank", F.lit(1.0)).alias("rank"), "outdegree")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.withColumn("rank", F.col("rank") / F.lit(total or 1.0))
