import hashlib
from collections import Counter, defaultdict

import numpy as np

from clickflow.llm.prefix_trie import TurnTree, build_trie, medians_first, with_ended_digest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended"]
SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the trie, counted by listing all beginnings of all conversations."""
    members, ended = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        ended[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    text = lambda node: ",".join(map(str, ended.get(node, [])))
    return {(found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node],
             leaves[node], saved[node], hashlib.sha256(text(node).encode()).hexdigest())
            for node, found in members.items()}


def rows_of(conversations):
    return [(c, i, role, text, "made up", 0) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]


def nodes_of(trie):
    rows = [tuple(r) for r in with_ended_digest(trie, "ended").select(COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force_across_ranges(spark):
    rng = np.random.default_rng(5)
    # Made-up chat turns: few texts, so that openings are shared; a third are the same conversation.
    texts = ["hi", "grüß dich", "", "what is Spark?", "a" * 300]
    made = {int(c): [(("user", "assistant")[i % 2], texts[rng.integers(0, 5)])
                     for i in range(rng.integers(0, 7))] for c in rng.permutation(10 ** 12 + np.arange(400))}
    for c in list(made)[:130]:
        made[c] = [("user", "hi"), ("assistant", "hello")]
    turns = spark.createDataFrame(rows_of(made), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert nodes_of(build_trie(turns, ids)) == brute_force(made)
    # Small ranges share many nodes, which have to be merged.
    assert nodes_of(build_trie(turns, ids, block=20)) == brute_force(made)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", "", 0), (1, 0, "user", None, "", 0), (1, 0, "user", None, "", 0),
            (2, 5, "", "first", "", 0), (None, 0, "user", "no conversation", "", 0), (9, 0, "u", "x", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    expected = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: []}
    assert nodes_of(build_trie(turns, ids)) == brute_force(expected)
    del expected[3]
    assert nodes_of(build_trie(turns)) == brute_force(expected | {9: [("u", "x")]})
    assert nodes_of(build_trie(turns.limit(0))) == set()


def test_tree_is_balanced():
    tree = TurnTree()
    for i in medians_first(1023):
        tree.insert([i])

    def height(node):
        return node and 1 + max(height(tree.low[node]), height(tree.high[node]))

    assert height(tree.middle[0]) == 10
