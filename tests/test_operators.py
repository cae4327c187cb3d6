"""Compare the generic operators with brute-force results on groups spanning several partitions."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, least, lit

from gavelpost.operators.graphs import connected_components, resolve_link_chains
from gavelpost.operators.joins import (
    join_on_overlapping_days,
    lookup_join,
    covering_day_buckets,
)
from gavelpost.operators.ordered import (
    exact_median,
    add_row_numbers_with_duplicates,
    scan_in_order,
)
from gavelpost.operators.sessions import sessionise
from gavelpost.operators.similarity import (
    generate_candidate_pairs,
    rank_members_by_rarity,
    find_similar_sets,
)
from gavelpost.operators.spacing import throttle_events
from gavelpost.operators.timetable import LogIntervalIndex
from tests.support import NOW, make_df, hours, values


@pytest.fixture
def chance():
    return random.Random(7)


def test_running_aggregates_carry_across_partitions(spread_spark, chance):
    rows = [
        (
            chance.choice([1] * 12 + [None, 0, 2]),
            position,
            chance.choice([None, None, -3, 5, 8]),
        )
        for position in range(300)
    ]
    expected, totals, last_amounts = [], {}, {}
    for group, position, amount in rows:
        previous_amount = last_amounts.get(group)
        if amount is not None:
            totals[group], last_amounts[group] = totals.get(group, 0) + amount, amount
        expected.append((position, totals.get(group), previous_amount))

    scanned_df = scan_in_order(
        make_df(spread_spark, rows, "team int, place int, amount int"),
        by=["team"],
        order=["place"],
        sums={"total": col("amount")},
        previous={"before": col("amount")},
    )
    assert values(scanned_df, "place", "total", "before") == expected
    assert len(scanned_df.inputFiles()) > 1


def test_running_sum_includes_all_ties_at_partition_boundary(spread_spark):
    df = spread_spark.range(90).select(floor(col("id") / 3).alias("place"))
    scanned_df = scan_in_order(df, by=[], order=["place"], sums={"total": lit(1)})
    assert values(scanned_df, "place", "total") == [(n // 3, n + 1) for n in range(90)]


def test_row_numbers_are_sequential_with_many_duplicates(spread_spark):
    df = spread_spark.range(25_010).select(least("id", lit(5)).alias("value"))
    numbered = add_row_numbers_with_duplicates(df, [], ["value"], "number").toArrow()
    assert numbered["number"].to_pylist() == list(range(1, 25_011))
    assert numbered["value"].to_pylist() == [0, 1, 2, 3, 4] + [5] * 25_005


def test_exact_median(spread_spark, chance):
    groups = {
        size: [float(chance.randint(0, 40)) for _ in range(size)]
        for size in (1, 2, 7, 200)
    }
    rows = [
        (size, *pair)
        for size, samples in groups.items()
        for pair in Counter(samples).items()
    ]
    medians_df = exact_median(
        make_df(spread_spark, rows, "id int, x double, n int"), "id", "x", "n"
    )
    assert values(medians_df) == [
        (size, statistics.median(samples)) for size, samples in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spread_spark, how):
    ids = [-(2**63), -1, 0, 0, 2**63 - 1, None]
    df = make_df(
        spread_spark, [(key, n) for n, key in enumerate(ids)], "key bigint, n int"
    )
    lookup_df = make_df(
        spread_spark, [(key, 1) for key in ids[::2] + [None]], "key bigint, tag int"
    )
    assert values(lookup_join(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_overlap_join_emits_each_pair_once(spark):
    long_and_reversed = [(1, hours(0), hours(80)), (2, hours(5), hours(1))]
    left_df = make_df(
        spark, long_and_reversed, "a int, s timestamp_ntz, e timestamp_ntz"
    )
    intervals = [
        (1, hours(-30), hours(60)),
        (2, hours(95), hours(95)),
        (3, hours(96), hours(99)),
    ]
    right_df = make_df(
        spark, [*intervals, (4, None, NOW)], "b int, t timestamp_ntz, u timestamp_ntz"
    )
    pairs_df = join_on_overlapping_days(
        left_df, (col("s"), col("e")), right_df, (col("t"), col("u"))
    )
    assert values(pairs_df, "a", "b") == [(1, 1), (1, 2)]


def test_overlap_join_matches_naive_range_join_for_any_interval_length(
    spread_spark, chance
):
    def generate_intervals():
        for interval_id in range(150):
            start = hours(chance.choice([0, -474_000]) + chance.uniform(-4000, 4000))
            length = (
                chance.choice([-5, 0, 30, 400, 9000, 900_000, 60_000_000])
                * chance.random()
            )
            yield interval_id, start, start + timedelta(hours=length)

    left_rows = list(generate_intervals())
    right_rows = list(generate_intervals())
    left_df = make_df(
        spread_spark, left_rows, "a int, s timestamp_ntz, e timestamp_ntz"
    )
    right_df = make_df(
        spread_spark, right_rows, "b int, t timestamp_ntz, u timestamp_ntz"
    )
    pairs_df = join_on_overlapping_days(
        left_df, (col("s"), col("e")), right_df, (col("t"), col("u"))
    )
    assert values(pairs_df, "a", "b") == [
        (left_id, right_id)
        for left_id, left_start, left_end in left_rows
        for right_id, right_start, right_end in right_rows
        if left_start <= left_end
        and right_start <= right_end
        and left_start.date() <= right_end.date()
        and right_start.date() <= left_end.date()
    ]


def test_bucket_count_stays_small_for_long_intervals(spark):
    first_day = col("id") * 37 - 9000
    bucket_counts = (
        F.size(covering_day_buckets(first_day, first_day + days - 1))
        for days in (1, 365, 36_500)
    )
    day_buckets, year_buckets, century_buckets = (
        spark.range(600).agg(*map(F.max, bucket_counts)).first()
    )
    assert day_buckets == 1 and year_buckets <= 30 and century_buckets <= 65


@pytest.mark.parametrize("entries", [[], [0, 0, 5, 6, 200]])
def test_interval_index_locates_timestamps_before_within_and_after_log(spark, entries):
    log_df = make_df(spark, [(hours(entry),) for entry in entries], "at timestamp_ntz")
    probes = [-500, -1, 0, 1, 5, 6, 7, 100, 200, 201, 900]
    probes_df = make_df(
        spark, [(hours(probe),) for probe in probes], "time timestamp_ntz"
    )

    def get_expected_location(probe):
        earlier = [hours(entry) for entry in entries if entry < probe]
        later = [hours(entry) for entry in entries if entry >= probe]
        return (
            hours(probe),
            len(earlier),
            max(earlier, default=None),
            min(later, default=None),
        )

    located_df = LogIntervalIndex(log_df, "at").locate(probes_df, col("time"), "place")
    assert values(located_df, "time", "place.*") == [
        get_expected_location(probe) for probe in probes
    ]


def test_resolve_link_chains_handles_long_chains_branches_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 70)}
    links = chain | {
        100: 30,
        101: 30,
        200: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 300,
        400: 999,
    }

    def traverse(start):
        node, steps = start, 1
        while links[node] in links:
            node, steps = links[node], steps + 1
            if steps > len(links):
                return start, None, None, None, True
        return start, links[node], node, steps, False

    resolved_df = resolve_link_chains(
        make_df(spark, links.items(), "node bigint, target bigint")
    )
    assert values(resolved_df) == [traverse(start) for start in sorted(links)]


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = [(node, node + 1) for node in range(60)]
    star = [(-5, node) for node in range(100, 140)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200), (202, 202)]
    labelled_df = connected_components(
        make_df(spark, path + star + cycle, "a bigint, b bigint")
    )
    components = defaultdict(list)
    for node, component in values(labelled_df, "node", "component"):
        components[component].append(node)
    assert sorted(components.values()) == [
        [-5, *range(100, 140)],
        [*range(61)],
        [200, 201, 202],
    ]


def test_throttle_events_matches_sequential_reference(spark, chance):
    events = [
        (group, cooldown_hours, hours(chance.randint(0, 60) / 2), event_id)
        for event_id, (group, cooldown_hours) in enumerate(
            [(1, 4)] * 90 + [(2, 7)] * 20 + [(3, 4)] * 6
        )
    ]
    expected, next_allowed_at = [], {}
    for group, cooldown_hours, event_time, event_id in sorted(events):
        if event_time >= next_allowed_at.get(group, event_time):
            next_allowed_at[group] = event_time + timedelta(hours=cooldown_hours)
            expected.append((group, cooldown_hours, event_time, event_id))

    events_df = make_df(
        spark, events + events[::9], "id bigint, wait int, at timestamp_ntz, number int"
    )
    throttled_df = throttle_events(events_df, ["id"], ["at", "number"], "wait")
    assert values(throttled_df) == expected


def test_throttle_events_handles_hot_key(spark, chance):
    times = [hours(chance.randint(0, 800_000) / 4) for _ in range(120_000)]
    expected = []
    for time in sorted(times):
        if not expected or time >= expected[-1] + timedelta(hours=3):
            expected.append(time)
    events_df = make_df(
        spark, [(1, 3, time) for time in times], "id bigint, wait int, at timestamp_ntz"
    )
    assert values(throttle_events(events_df, ["id"], ["at"], "wait"), "at") == expected


def test_session_ends_only_when_gap_is_exceeded(spark):
    epsilon = timedelta(microseconds=1)
    times = [hours(-0.25), hours(0.25), hours(0.25), hours(0.75), hours(1.25) + epsilon]
    rows = [(1, time, page) for time, page in zip(times, "abaab")] + [
        (2, hours(0.5), "a")
    ]
    visits_df = make_df(spark, rows, "id bigint, at timestamp_ntz, page string")
    assert values(sessionise(visits_df, "id", "at", "page", gap_minutes=30)) == [
        (1, times[0], times[3], 4, 2),
        (1, times[4], times[4], 1, 1),
        (2, hours(0.5), hours(0.5), 1, 1),
    ]


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (0.3, 1), (1.0, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, chance, threshold, min_size
):
    sets = [{0, *chance.sample(range(25), chance.randint(0, 14))} for _ in range(80)]
    sets += [set(sets[3]), set(sets[4]), set(range(300)), set(range(150))]
    expected = [
        (id_a, id_b, len(set_a & set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= min_size
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    members_df = make_df(spark, rows + rows[::5], "set_id bigint, member bigint")
    similar_df = find_similar_sets(members_df, threshold, min_size)
    assert expected and values(similar_df, "set_a", "set_b", "shared") == expected


def test_members_common_to_all_sets_do_not_generate_candidate_pairs(spark):
    unique_member = col("id") * 2
    with_three_shared = explode(
        array(unique_member, unique_member + 1, *map(lit, (-1, -2, -3)))
    )
    members_df = (
        spark.range(20_000).select("id", with_three_shared).toDF("set_id", "member")
    )
    duplicate_set_df = members_df.where("set_id = 7").withColumn("set_id", lit(20_000))
    candidates_df = generate_candidate_pairs(
        rank_members_by_rarity(members_df.union(duplicate_set_df), 5), 0.5
    )
    assert values(candidates_df, "small", "large") == [(7, 20_000)]
