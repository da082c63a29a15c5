from collections import Counter
from zlib import crc32

import pytest
from xxhash import xxh64_digest

from shelfwork.llm.queries import shard_manifest
from shelfwork.llm.sharding import (
    N_SLOTS,
    IMBALANCE_TOLERANCE,
    ShardMap,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, collect_sorted_rows

DOCS = [(doc_id, f"{doc_id} " * (1 + doc_id % 50)) for doc_id in range(3_000)]


def validate_manifest(manifest_df, n_shards, position_col="position"):
    """Assert that shards are balanced and positions are contiguous, then return the manifest as a pandas DataFrame."""
    manifest = manifest_df.toArrow().to_pandas().set_index("doc_id").sort_index()
    loads = manifest.groupby("shard")["size"].sum()
    assert (
        list(loads.index) == list(range(n_shards)) and loads.max() <= 1.03 * loads.min()
    )
    assert all(
        sorted(shard[position_col]) == list(range(len(shard)))
        for _, shard in manifest.groupby("shard")
    )
    return manifest


def hashed(value):
    """Compute Spark's ``xxhash64`` of a string or a 64-bit integer."""
    data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
    return int.from_bytes(xxh64_digest(data, seed=42), "big", signed=True)


def reference_slot(doc_id, text, spread_texts, n_slots):
    return hashed(doc_id if text in spread_texts else text) % n_slots


def reference_next_shard_map(docs, previous_shards, previous_spread_texts, n_shards):
    """Return the next shard map's slot-to-shard list and spread texts, assuming the shard count is unchanged."""
    weights = Counter()
    n_copies = Counter(text for _, text in docs)
    for _, text in docs:
        weights[text] += len(text) + 8
    mean_load = weights.total() / n_shards
    hot_texts = {
        text
        for text, weight in weights.items()
        if weight > IMBALANCE_TOLERANCE * mean_load and n_copies[text] > 1
    }
    spread_texts = previous_spread_texts & hot_texts
    while True:
        shards, slot_sizes, loads = list(previous_shards), Counter(), [0] * n_shards
        for doc_id, text in docs:
            slot = reference_slot(doc_id, text, spread_texts, len(shards))
            slot_sizes[slot] += len(text) + 8
            loads[shards[slot]] += len(text) + 8
        while True:
            least_loaded = loads.index(min(loads))
            cost_delta, slot = min(
                (
                    size * (loads[least_loaded] + size - loads[shards[candidate]]),
                    candidate,
                )
                for candidate, size in slot_sizes.items()
            )
            if cost_delta >= 0:
                break
            loads[shards[slot]] -= slot_sizes[slot]
            loads[least_loaded] += slot_sizes[slot]
            shards[slot] = least_loaded
        overloaded = [
            shard
            for shard, load in enumerate(loads)
            if load > (1 + IMBALANCE_TOLERANCE) * mean_load
        ]
        hot_texts_per_shard = [
            [
                text
                for text in hot_texts - spread_texts
                if shards[hashed(text) % len(shards)] == shard
            ]
            for shard in overloaded
        ]
        texts_to_spread = {
            max(texts, key=weights.get) for texts in hot_texts_per_shard if texts
        }
        if not texts_to_spread:
            return shards, spread_texts
        spread_texts |= texts_to_spread


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    manifest = validate_manifest(
        shard_manifest(spark, str(data_dir / "sf0.1")), 24, "slot"
    )
    assert (
        len(manifest) == 10_000
        and manifest.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    )


def test_spreads_hot_text_exceeding_shard_size(cluster_like, tmp_path):
    duplicates = [(10_000 + i, "copy " * 25) for i in range(1_500)]
    validate_manifest(
        assign_shards(documents(cluster_like, DOCS + duplicates), str(tmp_path), 8), 8
    )


def test_spreads_only_hot_text_and_reverts_when_skew_ends(spark, tmp_path):
    hot_text = "copy " * 25
    maps_dir = str(tmp_path / "maps")
    colliding_text = next(
        text
        for i in range(10**6)
        if (hashed(text := str(i)) - hashed(hot_text)) % N_SLOTS == 0
    )
    base_docs = [
        *DOCS,
        *enumerate([colliding_text] * 9 + ["warm " * 20] * 99 + [hot_text] * 2, 5_000),
    ]
    skewed_docs = base_docs + [(10_000 + i, hot_text) for i in range(3_000)]

    shards, spread_texts, manifests = [slot % 8 for slot in range(N_SLOTS)], set(), []
    for docs, expected_spread in (
        (base_docs, set()),
        (skewed_docs, {hot_text}),
        (skewed_docs, {hot_text}),
        (base_docs, set()),
    ):
        manifests.append(
            validate_manifest(assign_shards(documents(spark, docs), maps_dir, 8), 8)
        )
        shards, spread_texts = reference_next_shard_map(docs, shards, spread_texts, 8)
        assert spread_texts == expected_spread
        assert ShardMap.load(spark, maps_dir) == ShardMap(
            len(manifests), shards, list(map(hashed, spread_texts))
        )
        slots = [reference_slot(*doc, spread_texts, N_SLOTS) for doc in docs]
        assert manifests[-1][["virtual_slot", "shard"]].values.tolist() == [
            [slot, shards[slot]] for slot in slots
        ]
    assert manifests[1]["shard"].equals(manifests[2]["shard"])

    map_v1, map_v2 = (ShardMap.load(spark, maps_dir, version) for version in (1, 2))
    write_shards(
        documents(spark, base_docs), map_v2, str(tmp_path / "moved"), since=map_v1
    )
    before = manifests[0]["shard"]
    after = manifests[1]["shard"][manifests[0].index]
    written_df = spark.read.parquet(str(tmp_path / "moved")).select(
        "document.doc_id", "shard"
    )
    assert collect_sorted_rows(written_df) == list(after[after != before].items())


def test_spreads_only_enough_texts_to_balance_shards(spark, tmp_path):
    docs = [(doc_id, f"text {doc_id % 5}") for doc_id in range(20_000)]
    validate_manifest(assign_shards(documents(spark, docs), str(tmp_path), 4), 4)
    assert len(ShardMap.load(spark, str(tmp_path)).spread_texts) == 1


def test_rebalancing_saves_new_version_and_limits_data_movement(spark, tmp_path):
    docs_df = documents(spark, DOCS)
    maps_dir = str(tmp_path / "maps")
    initial, scaled_out, scaled_in = (
        validate_manifest(assign_shards(docs_df, maps_dir, n_shards), n_shards)
        for n_shards in (8, 9, 7)
    )
    assert [
        manifest["map_version"].max() for manifest in (initial, scaled_out, scaled_in)
    ] == [1, 2, 3]
    assert initial["virtual_slot"].equals(scaled_in["virtual_slot"])
    moved = scaled_out[scaled_out["shard"] != initial["shard"]]
    assert moved["size"].sum() <= 1.05 * initial["size"].sum() / 9

    write_shards(
        docs_df,
        ShardMap.load(spark, maps_dir, 2),
        str(tmp_path / "moved"),
        since=ShardMap.load(spark, maps_dir, 1),
    )
    written_df = spark.read.parquet(str(tmp_path / "moved")).select(
        "document.doc_id", "shard"
    )
    assert collect_sorted_rows(written_df) == list(moved["shard"].items())
    with pytest.raises(FileExistsError):
        ShardMap.load(spark, maps_dir).save(spark, maps_dir)


@pytest.mark.parametrize("docs", [[], [*EDGE_CASE_DOCS, (1, "ü" * 2_000_000)]])
def test_assign_shards_handles_edge_cases_and_empty_input(spark, tmp_path, docs):
    manifest = assign_shards(documents(spark, docs), str(tmp_path), 3).toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        collect_sorted_rows(manifest, "doc_id", "size", "text_crc32"),
        [(i, len(text) + 8, crc32(text)) for i, text in encoded],
    )
    assert len(set(collect_sorted_rows(manifest, "shard", "position"))) == len(docs)
    assert set(ShardMap.load(spark, str(tmp_path)).shards) == {0, 1, 2}


@pytest.mark.parametrize("docs", [[], [*EDGE_CASE_DOCS, (1, "ü" * 2_000_000)]])
def test_write_shards_round_trips_edge_cases_and_empty_input(spark, tmp_path, docs):
    docs_df = documents(spark, docs)
    path = str(tmp_path / "shards")
    write_shards(docs_df, ShardMap(1, [0, 1, 2], []), path)
    written_df = spark.read.schema(f"document {docs_df.schema.simpleString()}").parquet(
        path
    )
    assert collect_sorted_rows(written_df.select("document.*")) == collect_sorted_rows(
        docs_df
    )
