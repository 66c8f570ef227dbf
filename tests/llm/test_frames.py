"""Test the shared DataFrame utilities with a heavily skewed join key."""

from collections import Counter, defaultdict

from tallymesh.llm.frames import TILE_COLUMNS, tile_for_join


def test_tiling_splits_hot_key_and_joins_each_pair_exactly_once(any_session):
    left_df = any_session.range(400).selectExpr(
        "greatest(id - 390, 0) AS key", "id AS a"
    )
    right_df = any_session.range(120).selectExpr(
        "greatest(id - 115, 0) AS key", "id AS b"
    )
    tiled_left_df, tiled_right_df = tile_for_join(left_df, right_df, ["key"], 30)
    joined_rows = tiled_left_df.join(tiled_right_df, ["key", *TILE_COLUMNS]).collect()

    expected = left_df.join(right_df, "key").select("a", "b").collect()
    assert Counter((row.a, row.b) for row in joined_rows) == Counter(
        map(tuple, expected)
    )
    ids_by_tile_side = defaultdict(set)
    for row in joined_rows:
        for side in "ab":
            ids_by_tile_side[row.key, row.left_tile, row.right_tile, side].add(
                row[side]
            )
    assert max(map(len, ids_by_tile_side.values())) < 60
