"""Test the generic operators on multi-partition input against plain Python references."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import desc

from quarterbook.operators.components import connected_components
from quarterbook.operators.near_matches import candidate_pairs, find_similar_pairs
from quarterbook.operators.ranking import rank_rows, running_total
from tests.helpers import collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_rank_rows_with_skewed_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, rng.randrange(300)]), value) for value in range(5000)]
    expected = []
    for group in sorted({group for group, _ in rows}):
        values = [value for owner, value in rows if owner == group]
        expected += [
            (group, value, len(values) - n, len(values))
            for n, value in enumerate(values)
        ]
    df = spark.createDataFrame(rows, "owner int, value int")
    assert collect_tuples(rank_rows(df, [desc("value")], ["owner"])) == expected


def test_add_running_total(spark):
    values = [(n * 7919) % 101 - 50 for n in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value int")
    totals = running_total(df, ["id"], "value")
    expected = [
        (n, total, sum(values)) for n, total in enumerate(accumulate(values), start=1)
    ]
    assert (
        collect_tuples(totals, "position", "running_total", "grand_total") == expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    rng = random.Random(1)
    nodes = [str(number) for number in rng.sample(range(10**6), 2600)]
    chain, star = nodes[:1500], nodes[1500:2300]
    cycles = [nodes[start : start + 3] for start in range(2300, 2600, 3)]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [pair for cycle in cycles for pair in combinations(cycle, 2)] * 2
    rng.shuffle(edges)
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    expected = [
        (node, min(group))
        for group in (chain, star, *cycles)
        for node in sorted(group)[1:]
    ]
    assert collect_tuples(components) == sorted(expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_finds_all_similar_pairs_at_any_length(spark):
    rng = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def apply_random_edits(word, edits):
        for _ in range(edits):
            position = rng.choice([0, len(word), rng.randint(0, len(word))])
            inserted = rng.choice(["", rng.choice(alphabet)])
            word = word[:position] + inserted + word[position + rng.randrange(2) :]
        return word

    lengths = [1, 2, 3, 5, 7, 12, *range(63, 68), 120]
    base_words = ["".join(rng.choices(alphabet, k=length)) for length in lengths] + [
        "AAAAAA"
    ]
    words = sorted(
        {
            apply_random_edits(word, edits % 4)
            for word in base_words
            for edits in range(12)
        }
        - {""}
    )
    expected = [
        (left, right, distance)
        for left, right in combinations(words, 2)
        if abs(len(left) - len(right)) <= 2
        and (distance := edit_distance(left, right)) <= 2
    ]
    assert (
        collect_tuples(
            find_similar_pairs(spark.createDataFrame(zip(words), "word string"))
        )
        == expected
    )


def test_long_names_with_shared_prefix_and_suffix_yield_few_candidates(spark):
    # The names are synthetic. Of the 8 million pairs, about 10,000 are within edit distance 2.
    numbers = random.Random(1).sample(range(10**6), 4000)
    template = (
        "COOPERATIVADETRABALHOMEDICOEODONTOLOGICO{:06}DAREGIAOMETROPOLITANADOVALELTDAME"
    )
    words = spark.createDataFrame(zip(map(template.format, numbers)), "word string")
    assert (
        candidate_pairs(words).distinct().count()
        < 10 * find_similar_pairs(words).count()
    )
