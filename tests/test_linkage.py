"""Test fuzzy name matching, connected components, pair counts and PageRank against brute-force implementations."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from cupel.operators.components import connected_components
from cupel.operators.cooccurrence import count_pairs
from cupel.operators.joins import find_hot_keys, join_groups, join_salted
from cupel.operators.pagerank import pagerank
from cupel.operators.similarity import find_similar_pairs
from cupel.reports import linkage, zones
from cupel.session import create_local_df
from cupel.sinks.scratch import Scratch
from tests.support import assert_same_rows, run_sql, tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
APPLICATIONS_WITH_ORG_NAME_SQL = "({{applications}}) WHERE org_name != ''"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def close_pairs(texts, key=str):
    pairs = (
        pair
        for pair in combinations(sorted(texts), 2)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    return [
        (a, b, distance)
        for a, b in pairs
        if (distance := edit_distance(key(a), key(b))) <= 2
    ]


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def expected_similar_names(folder):
    sql = f"SELECT city, org_name, count(*) FROM {APPLICATIONS_WITH_ORG_NAME_SQL} AND city != '' GROUP BY ALL"
    name_counts_by_city = defaultdict(dict)
    for city, name, count in tuples(run_sql(folder, sql)):
        name_counts_by_city[city][name] = count
    return [
        (city, a, b, distance, counts[a], counts[b])
        for city, counts in name_counts_by_city.items()
        for a, b, distance in close_pairs(
            counts, lambda name: name.translate(ASCII_LOWERCASE_TABLE)
        )
    ]


def expected_resolved_summary(folder):
    pairs = expected_similar_names(folder)
    component_by_node = components(
        (a, b) for _, a, b, distance, *_ in pairs if min(len(a), len(b)) >= 6 * distance
    )
    rows_by_org = defaultdict(list)
    for row in tuples(
        run_sql(
            folder,
            f"SELECT org_name, email, service_domain FROM {APPLICATIONS_WITH_ORG_NAME_SQL}",
        )
    ):
        rows_by_org[min(component_by_node.get(row[0], [row[0]]))].append(row)
    summary = []
    for rows in rows_by_org.values():
        names, emails, domains = zip(*rows, strict=True)
        canonical_name = max(sorted(set(names)), key=names.count)
        summary.append(
            (
                canonical_name,
                len(set(names)),
                len(rows),
                len(set(emails) - {None}),
                len(set(domains) - {None}),
            )
        )
    return summary


def expected_clusters(folder):
    rows = tuples(
        run_sql(
            folder,
            f"SELECT org_name, email, gst, org_website FROM {APPLICATIONS_WITH_ORG_NAME_SQL}",
        )
    )
    edges = []
    for name, _, *match_keys in rows:
        gst, website = (
            (text or "").strip(" ").translate(ASCII_LOWERCASE_TABLE)
            for text in match_keys
        )
        edges.append(
            (name, ("gst", gst) if re.fullmatch("[a-z0-9]{15}", gst) else name)
        )
        edges.append((name, ("website", website) if "." in website else name))
    component_by_node = components(edges)
    cluster_by_name = {
        name: min(node for node in component_by_node[name] if isinstance(node, str))
        for name in {row[0] for row in rows}
    }
    cluster_sizes = Counter(cluster_by_name.values())
    emails = defaultdict(list)
    for name, email, *_ in rows:
        emails[cluster_by_name[name]].append(email)
    user_counts = {
        cluster: len(set(members) - {None}) for cluster, members in emails.items()
    }
    return [
        (
            name,
            cluster,
            cluster_sizes[cluster],
            len(emails[cluster]),
            user_counts[cluster],
        )
        for name, cluster in cluster_by_name.items()
    ]


def expected_networks(folder):
    edges = tuples(
        run_sql(
            folder,
            f"SELECT email, org_name FROM {APPLICATIONS_WITH_ORG_NAME_SQL} AND email != ''",
        )
    )
    component_by_node = components((email, ("org", name)) for email, name in edges)
    networks = defaultdict(list)
    for edge in edges:
        networks[id(component_by_node[edge[0]])].append(edge)
    columns = [tuple(zip(*network, strict=True)) for network in networks.values()]
    return [
        (min(emails), len(set(emails)), len(set(names)), len(emails))
        for emails, names in columns
    ]


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)), int)
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes,
            weights.sum(axis=1).tolist(),
            weights.sum(axis=0).tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def expected_zone_rank(folder):
    sql = "SELECT pickup_zip, dropoff_zip, count(*) FROM taxi_trips GROUP BY ALL"
    return reference_pagerank(
        [edge for edge in tuples(run_sql(folder, sql)) if None not in edge]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (linkage.similar_organization_names, expected_similar_names),
        (linkage.resolved_organization_summary, expected_resolved_summary),
        (linkage.organization_clusters, expected_clusters),
        (linkage.account_networks, expected_networks),
        (zones.zone_flow_rank, expected_zone_rank),
    ],
)
def test_query_matches_brute_force(spark, awkward, query, expected):
    assert_same_rows(query(spark, awkward), expected(awkward))


@pytest.mark.parametrize(
    ("max_crowd", "few_texts"),
    [(1, 10_000), (8, 10_000), (20, 0), (40, 0), (10_000, 0)],
)
def test_finds_all_similar_pairs_across_lengths_and_blocking_tiers(
    spark, max_crowd, few_texts
):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [
                    0,
                    len(text),
                    max(len(text) - 1, 0),
                    rng.randint(0, len(text)),
                    rng.randint(0, len(text)),
                ]
            )
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "🙂"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [*range(11), *range(37, 44), 80, 81, 82, 83, 125]
    base_texts = ["".join(rng.choices("abcdef ", k=length)) for length in lengths]
    # The leading windows of these strings share one hot blocking key, so a later window must find their pairs.
    base_texts += [
        "a" * (8 * num_windows) + string.ascii_uppercase[:suffix_len]
        for num_windows in (1, 2, 3)
        for suffix_len in (5, 8, 12)
    ]
    groups = {
        group_id: {base, *(apply_random_edits(base) for _ in range(25))}
        for group_id, base in enumerate(base_texts)
    }
    texts_df = create_local_df(
        spark,
        [(n, text) for n, group in groups.items() for text in group],
        "n int, text string",
    )
    pairs = find_similar_pairs(texts_df, "n", "text", 2, max_crowd, few_texts).collect()
    actual = [(n, *sorted((a, b)), distance) for n, a, b, distance in pairs]
    assert_same_rows(
        actual,
        [(n, *pair) for n, group in groups.items() for pair in close_pairs(group)],
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    chain_edges = pairwise(rng.sample(range(300), 300))
    hub_edges = [(1000, 1000 + spoke) for spoke in range(1, 200)] * 2
    random_edges = [rng.sample(range(2000, 2300), 2) for _ in range(150)]
    edges = [*chain_edges, *hub_edges, *random_edges]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, components(edges).values())
    )


def test_star_graphs_centered_on_min_node_use_it_as_component_id(spark):
    edges_df = spark.range(400).selectExpr("id AS a", "id % 20 AS b")
    assert_same_rows(
        connected_components(edges_df), [(node, node % 20) for node in range(400)]
    )


def test_pairs_are_not_double_counted_in_split_groups(spark):
    rng = random.Random(8)
    groups = [
        set(range(40)),
        *(set(rng.sample(range(9), rng.randint(1, 6))) for _ in range(100)),
    ]
    memberships_df = create_local_df(
        spark,
        [(n, item) for n, items in enumerate(groups) for item in items],
        "n int, item int",
    )
    expected = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        count_pairs(memberships_df, "n", "item", 4),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_pagerank_converges_with_dangling_nodes_and_cycles(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (2, 4, 9),
        (3, 3, 1),
        (3, 5, 4),
        (6, 1, 2),
        (7, 6, 1),
        (7, 8, 1),
    ]
    ranks_df = pagerank(
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert_same_rows(ranks_df, reference_pagerank(edges))


def test_pagerank_handles_hub_with_salted_edges(spark):
    edges = [(0, spoke, spoke % 3 + 1) for spoke in range(1, 200)] + [
        (1, 0, 1),
        (2, 3, 5),
    ]
    ranks_df = pagerank(
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert_same_rows(ranks_df, reference_pagerank(edges))


def test_graph_operators_handle_graph_without_edges(spark):
    assert pagerank(
        create_local_df(spark, [], "source bigint, target bigint, weight bigint")
    ).isEmpty()
    assert connected_components(
        create_local_df(spark, [(1, 1)], "a int, b int")
    ).isEmpty()


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast and AQE disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(session, how):
    skewed_df = session.range(3000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN 0 WHEN id < 2990 THEN id END AS key"
    )
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")
    hot_keys_df = find_hot_keys(skewed_df, ["key"], Scratch(session))
    assert [row.key for row in hot_keys_df.collect()] == [0]
    actual = (
        join_salted(skewed_df, lookup_df, hot_keys_df, how)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in actual], skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter(row.task for row in actual).values()) < 900


def test_connected_components_handles_hub_without_aqe(session):
    edges_df = session.range(1, 3000).selectExpr(
        "IF(id < 2000, 0, -id) AS a", "id AS b"
    )
    component_sizes = Counter(
        row.component for row in connected_components(edges_df).collect()
    )
    assert Counter(component_sizes.values()) == {2000: 1, 2: 1000}


def test_join_groups_spreads_hot_key_across_partitions_without_dropping_rows(session):
    skewed_df = session.range(3000).selectExpr("id", "IF(id < 1500, 0, id) AS key")
    counts_df = skewed_df.groupBy("key").count().filter("key < 2900")
    joined_df = join_groups(skewed_df, counts_df, ["key"], Scratch(session)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = joined_df.collect()
    assert sorted((row.id, row["count"]) for row in actual) == [
        (n, 1500 if n < 1500 else 1) for n in range(2900)
    ]
    assert max(Counter(row.task for row in actual).values()) < 900
