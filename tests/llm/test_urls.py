import re
from random import Random

import pyarrow.parquet as pq

from shelfwork.llm.queries import URL_RULES, url_verdicts
from shelfwork.llm.sql import URL_VERDICTS
from shelfwork.llm.urls import canonicalize_url, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def apply_url_rules(spark, pages, rules=URL_RULES, **options):
    pages = with_conflicting_columns(make_df(spark, "page_id long, url string", pages))
    return classify_urls(
        pages,
        make_df(spark, "verdict string, host string, path string", rules),
        **options,
    ).drop("url")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:8080/": ("example.net:8080", "/", None, "allow"),
        "x://net/a://example.com/de/": ("net", "/a://example.com/de/", "net/", "block"),
        "http://É.example.com/de": ("É.example.com", "/de", None, "allow"),
        f"http://{'a.' * 50_000}org/fr/{'b/' * 50_000}": (
            f"{'a.' * 50_000}org",
            f"/fr/{'b/' * 50_000}",
            "org/fr/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_sorted_rows(apply_url_rules(spark, enumerate(expected))) == [
        (page_id, *row) for page_id, row in enumerate(expected.values())
    ]


def test_handles_ties_null_ids_duplicates_and_incomplete_rules(spark):
    rules = [
        ("allow", "b.test", "/"),
        ("block", "test", "/ab"),
        ("allow", "c.test", None),
        ("block", "C.test", ""),
    ]
    rules += [("block", None, "/"), (None, "d.test", "/"), ("allow", "b.test", "/")]
    pages = [
        (1, "http://b.test/abc"),
        (1, "http://b.test/abc"),
        (1, "http://d.test/"),
        (None, "http://c.test"),
    ]
    assert collect_sorted_rows(
        apply_url_rules(spark, pages, rules), "page_id", "rule", "verdict"
    ) == [
        (None, "c.test", "block"),
        (1, None, "allow"),
        *[(1, "b.test/", "allow")] * 2,
    ]


def test_url_variants_share_canonical_url(spark):
    urls = [
        "https://me@WWW.a.test:443/p/?y=2&utm_source=z&x=1#top",
        "http://a.test./p?x=1&y=2",
        "http://a.test/?",
        "a.test",
    ]
    canonical_df = make_df(spark, "url string", zip(urls)).select(
        canonicalize_url("url")
    )
    assert collect_sorted_rows(canonical_df) == [
        (None,),
        ("a.test",),
        *[("a.test/p?x=1&y=2",)] * 2,
    ]


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(cluster_like):
    blocklist_df = make_df(
        cluster_like,
        "url string",
        [(f"http://a.test/{i}",) for i in range(0, 3_000, 3)],
    )
    pages = [
        (page_id, f"https://www.a.test/{page_id if page_id < 600 else 0}/")
        for page_id in range(900)
    ]
    verdicts_df = apply_url_rules(
        cluster_like,
        pages,
        [("allow", "a.test", "/33/")],
        blocked_urls=blocklist_df,
        bits_per_key=0.5,
    )
    expected = [
        (page_id,)
        for page_id in range(900)
        if page_id >= 600 or page_id % 3 == 0 and page_id != 33
    ]
    assert (
        collect_sorted_rows(verdicts_df.filter("verdict = 'block'"), "page_id")
        == expected
    )


def test_random_url_verdicts_match_brute_force(cluster_like):
    rng = Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/a", "/b", "/A"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), host, path)
        for host, path in (generate_host_and_path() for _ in range(60))
        if path
    ]
    blocklist = {
        host + path.rstrip("/")
        for host, path in (generate_host_and_path() for _ in range(200))
    }
    url_templates = [
        "http://{}{}",
        "https://WWW.{}{}#top",
        "http://me@{}:80{}?utm_medium=x",
        "http://{}{}?page=2",
    ]
    pages, rule_results = [], []
    for page_id in range(3_000):
        (hostname, path), template = generate_host_and_path(), rng.choice(url_templates)
        pages.append((page_id, template.format(hostname, path)))
        host = re.split("[/?#]", pages[-1][1])[2].lower()
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        canonical = hostname + path.rstrip("/") + "?page=2" * template.endswith("2")
        rule_results.append(
            (
                page_id,
                host,
                path,
                canonical,
                *max(matching_rules, default=(0, 0, None, None))[2:],
            )
        )
    blocked = blocklist | {
        canonical for *_, canonical, verdict, _ in rule_results if verdict == "block"
    }

    blocklist_df = make_df(
        cluster_like, "url string", [(f"ftp://{url}/",) for url in blocklist]
    )
    assert collect_sorted_rows(
        apply_url_rules(
            cluster_like,
            pages,
            rules,
            blocked_urls=blocklist_df,
            block_respellings=True,
        )
    ) == [
        (
            page_id,
            host,
            path,
            rule,
            verdict or ("block" if canonical in blocked else "allow"),
        )
        for page_id, host, path, canonical, verdict, rule in rule_results
    ]


def test_blocks_variants_of_blocked_url(spark, tmp_path):
    urls = [
        "http://example.com/de/1",
        "https://me@example.com:443/de/1/?utm_source=x",
        "https://example.com:443/de/2",
    ]
    pq.write_table(
        make_arrow_table("page_id long, url string", enumerate([*urls, None])),
        tmp_path / "pages.parquet",
    )
    verdicts = url_verdicts(spark, str(tmp_path)).toArrow()
    assert collect_sorted_rows(verdicts, "page_id", "verdict") == list(
        enumerate(["block", "block", "allow", "allow"])
    )
    assert_matches_sql(verdicts, tmp_path, URL_VERDICTS)


def test_empty_tables(spark):
    assert collect_sorted_rows(apply_url_rules(spark, [])) == []
    assert collect_sorted_rows(
        apply_url_rules(spark, [(1, "http://a.test/")], [], default="block"), "verdict"
    ) == [("block",)]


def test_no_python_runs_on_executors(spark, data_dir):
    plan = get_physical_plan(url_verdicts(spark, str(data_dir / "sf0.001")))
    assert not [
        node
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
        if node in plan
    ]
