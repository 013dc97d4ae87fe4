"""Test index page parsing against the standard library's HTML parser. All pages are synthetic."""

import random
from collections import defaultdict
from datetime import date

import pytest

from quarterbook.plans.ingest import collection
from tests import brute_force
from tests.helpers import (
    add_rows,
    assert_same_rows,
    write_files,
    table_rows,
    collect_tuples,
    utc,
)
from tests.sample_files import edge_case_archives

SNIPPETS = [
    '<a href="a-4T2024.zip">x</a>',
    "<A HREF='b \"1\"-1T2025.zip'>",
    "<a\nhref = c/2T2025.zip class=x>",
    '<a title="a > b" data-href="no.zip" href=" padded ">',
    "<a title='href=\"no.zip\"' href='3T2025.zip' href='second'/>",
    '<a hreflang="pt" href="?a=1&amp;b=2&#38;c&#x26;d&eacute;&unknown;">',
    '<a href="..&#47;"><a href="../"><a href=""><a href><a name="top"><a>',
    '<a href="1t2025.zip"><a href="1T2025.ZIP"><a href="1T2025.zip\n">',
    '<a href="Relatorio_CADOP.csv"><a href="cadop.zip">',
    '<a href="relatório.csv"><a href="cadop.CSV">',
    '<a href="x/CadOp.zip">',
    '<!-- <a href="no-1T2025.zip"> -->',
    "<SCRIPT type='a>b'>w('<a href=\"no-1T2025.zip\">')</SCRIPT >",
    '<style>/* <a href="no.zip"> */</style>',
    '<img alt="<a href=no.zip> <!--"><abbr href="no.zip"><link href="no.zip"><scripts>',
    "<!DOCTYPE html> 1 < 2 <é it's",
]


def edge_case_pages() -> list[dict]:
    rng = random.Random(1)
    paths = ["contas/", "contas/2024/", "contas/2025/", "contas/12025/", "cadastro/"]
    return [
        {
            "page_id": page_id,
            "url": f"https://{rng.randrange(12)}.example.org/{rng.choice(paths)}",
            "fetched_at": utc(f"2025-09-0{rng.randint(1, 2)}"),
            "status": rng.choice([200, 200, 200, 404, None]),
            "html": "".join(rng.choices(SNIPPETS, k=rng.randrange(12))) or None,
        }
        for page_id in range(200)
    ]


@pytest.fixture(scope="module", params=["sample", "odd"])
def pages(request, test_data):
    return (
        edge_case_pages()
        if request.param == "odd"
        else table_rows(test_data / "sf0.01", "listings")
    )


@pytest.fixture
def data_dir(spark, pages, tmp_path):
    return add_rows(tmp_path, "listings", pages)


def test_extracts_links(spark, pages, data_dir):
    expected = [
        {"page_id": page["page_id"], "pos": pos, "url": page["url"], "href": href}
        for page in pages
        if page["status"] == 200
        for pos, href in enumerate(brute_force.extract_links(page["html"]), start=1)
    ]
    assert_same_rows(collection.extract_listing_links(spark, data_dir), expected)


def test_handles_large_and_truncated_html(spark, tmp_path):
    html = (
        f"<!--{'-x' * 200_000}--><a {'k=v ' * 50_000}href=first>"
        f"<script>{'<' * 200_000}</script><a href=second><a href='never closed"
    )
    data_dir = add_rows(tmp_path, "listings", [(1, "u", utc("2025-01-01"), 200, html)])
    links = collection.extract_listing_links(spark, data_dir)
    assert collect_tuples(links, "pos", "href") == [(1, "first"), (2, "second")]


def test_entity_prefixes_in_attributes_are_not_decoded(spark, tmp_path):
    # Per the HTML standard, "&copy=" and "&nothing;" stay literal. Older html.parser decodes both.
    page = (1, "u", utc("2025-01-01"), 200, "<a href='?a&copy=1&nothing;&copy'>")
    links = collection.extract_listing_links(
        spark, add_rows(tmp_path, "listings", [page])
    )
    assert collect_tuples(links, "href") == [("?a&copy=1&nothing;©",)]


def test_registry_link(spark, pages, data_dir):
    sorted_pages = sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    latest_by_url = {
        page["url"]: page for page in sorted_pages if page["url"].endswith("/cadastro/")
    }
    expected = []
    for url, page in latest_by_url.items():
        matching_links = (
            url + href
            for href in brute_force.extract_links(page["html"])
            if href[-4:] in (".csv", ".zip")
            and any(word in href.lower() for word in ("relatorio", "cadop"))
        )
        link = next(matching_links, None)
        zipped = link and link.endswith(".zip")
        expected.append(
            {"url": url, "page_id": page["page_id"], "file_url": link, "zipped": zipped}
        )
    assert_same_rows(collection.pick_registry_link(spark, data_dir), expected)


def test_download_plan_and_reports(spark, pages, data_dir, tmp_path, test_data):
    archives = table_rows(test_data / "sf0.01", "archives")
    archives.append({"file_name": "2024_4T_a-4T2024.zip"})
    add_rows(tmp_path, "archives", archives)
    downloaded = {file["file_name"] for file in archives}
    links, requested_quarters = set(), set()
    for page in pages:
        for year, quarter in [(2024, 4), (2025, 1), (2025, 2)]:
            if page["status"] == 200 and (url := page["url"]).endswith(f"/{year}/"):
                requested_quarters.add((url, year, quarter))
                for href in brute_force.extract_links(page["html"]):
                    name = f"{year}_{quarter}T_{href}"
                    if href.endswith(f"{quarter}T{year}.zip"):
                        links.add(
                            (
                                url,
                                name,
                                year,
                                quarter,
                                url + href,
                                name not in downloaded,
                            )
                        )

    plan = collection.plan_archive_downloads(
        spark, data_dir, data_dir, as_of=date(2025, 9, 30)
    )
    assert collect_tuples(plan) == sorted(links)
    manifest = [row["file_name"] for row in table_rows(tmp_path, "download_manifest")]
    assert sorted(manifest) == sorted({link[1] for link in links} - downloaded)
    failed_page_ids = {row["page_id"] for row in table_rows(tmp_path, "failed_fetches")}
    assert failed_page_ids == {
        page["page_id"] for page in pages if page["status"] != 200
    }
    missing_quarters = {
        tuple(row.values()) for row in table_rows(tmp_path, "unoffered_quarters")
    }
    assert missing_quarters == requested_quarters - {
        (link[0], link[2], link[3]) for link in links
    }


def test_rerun_skips_downloaded_files(spark, tmp_path):
    html = "".join(f"<a href={quarter}T2025.zip>" for quarter in (1, 2, 3, 4))
    data_dir = add_rows(
        tmp_path, "listings", [(1, "u/2025/", utc("2025-01-01"), 200, html)]
    )

    def build_manifest(downloaded):
        landing_dir = write_files(tmp_path / "in", downloaded)
        collection.plan_archive_downloads(
            spark,
            data_dir,
            data_dir,
            as_of=date(2025, 7, 1),
            quarters=2,
            include_current=True,
            landing_dir=landing_dir,
        )
        return sorted(
            row["file_url"] for row in table_rows(tmp_path, "download_manifest")
        )

    assert build_manifest({}) == ["u/2025/2T2025.zip", "u/2025/3T2025.zip"]
    assert build_manifest({"2025_2T_2T2025.zip": b""}) == ["u/2025/3T2025.zip"]


def test_plans_redownload_of_invalid_archives(
    spark, pages, data_dir, tmp_path, test_data
):
    archives = table_rows(test_data / "sf0.01", "archives") + edge_case_archives()
    archives.append(
        {"file_name": "2024_4T_a-4T2024.zip", "content": b"<html>Not found"}
    )
    add_rows(tmp_path, "archives", archives)
    urls_by_file = defaultdict(list)
    for page in pages:
        year = page["url"].split("/")[-2]
        for href in (
            brute_force.extract_links(page["html"]) if page["status"] == 200 else []
        ):
            if href.endswith(f"T{year}.zip"):
                urls_by_file[f"{year}_{href[-10]}T_{href}"].append(page["url"] + href)
    expected = [
        (
            file["file_name"],
            file["status"],
            min(urls_by_file[file["file_name"]], default=None),
        )
        for file in brute_force.open_archives(archives)
        if file["status"] in ("error", "no_member")
    ]
    assert any(url for *_, url in expected)
    manifest = collection.plan_redownloads(spark, data_dir)
    assert collect_tuples(manifest, "file_name", "status", "file_url") == sorted(
        expected
    )
