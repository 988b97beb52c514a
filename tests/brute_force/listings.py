"""Brute-force reference implementations for listing pages, download plans and the archive store."""

import contextlib
import datetime
import html
import re
from functools import cache
from urllib.parse import urlsplit

from tests.brute_force import feeds
from tests.support import Record, group_by_key, index_by_key

_COMMENT_OR_SCRIPT = re.compile(
    r"<!--.*?-->|<script\b.*?</script>", re.DOTALL | re.IGNORECASE
)
_TAG = re.compile(r"""<(/?)([a-zA-Z]\w*)((?:"[^"]*"|'[^']*'|[^>])*)>""")
_ATTRIBUTE = re.compile(r"""(\w+)=(?:"([^"]*)"|'([^']*)')""")
_DATE_FORMATS = {
    "%d %B %Y": r"\d{1,2} \w+ \d{4}",
    "%d %b %Y": r"\d{1,2} \w+ \d{4}",
    "%B %d, %Y": r"\w+ \d{1,2}, \d{4}",
    "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
}


def get_latest_fetches(rows, *key_columns):
    return index_by_key(
        sorted(rows, key=lambda row: row.key("fetched_at", "fetch_id"), reverse=True),
        *key_columns,
    )


def extract_anchors(page):
    text = _COMMENT_OR_SCRIPT.sub("", page.html or "")
    depth = 0
    page_anchors = []
    for tag in _TAG.finditer(text):
        tag_name = tag[1] + tag[2].lower()
        attrs = {
            key.lower(): html.unescape(double_quoted or single_quoted)
            for key, double_quoted, single_quoted in _ATTRIBUTE.findall(tag[3])
        }
        if tag_name == "div" and (depth or "row" in attrs.get("class", "").split()):
            depth += 1
        elif tag_name == "/div" and depth == 1:
            break
        elif tag_name == "/div" and depth:
            depth -= 1
        elif tag_name == "a" and depth:
            anchor_text = html.unescape(
                _TAG.sub("", re.split("(?i)</a>", text[tag.end() :])[0])
            ).strip()
            anchor = page.pick(
                "url",
                "agency",
                pos=len(page_anchors),
                href=attrs.get("href"),
                text=anchor_text,
            )
            page_anchors.append(
                anchor.plus(css_class=attrs.get("class", "").strip() or None)
            )
    return page_anchors


def _parse_date(text, formats=tuple(_DATE_FORMATS)):
    for date_format in formats:
        with contextlib.suppress(ValueError):
            if re.fullmatch(_DATE_FORMATS[date_format], text):
                return datetime.datetime.strptime(text, date_format).date()
    return None


def extract_links(anchors):
    for anchor in anchors:
        if anchor.css_class is None and anchor.href is not None:
            link = anchor.pick(
                "url",
                "pos",
                "agency",
                link_url="{}://{}".format(*urlsplit(anchor.url)) + anchor.href,
            )
            if "p=" in anchor.href:
                yield link.plus(kind="page", link_date=None)
            elif _parse_date(anchor.text):
                yield link.plus(kind="download", link_date=_parse_date(anchor.text))


@cache
def anchors(tables):
    return [
        anchor
        for page in get_latest_fetches(tables.rows("listing_pages"), "url").values()
        for anchor in extract_anchors(page)
    ]


@cache
def links(tables, kind=None):
    return [
        link for link in extract_links(anchors(tables)) if kind in (None, link.kind)
    ]


@cache
def _links_by_page(tables):
    return group_by_key(links(tables), "url", "kind")


def get_page_links(tables, url, kind):
    return _links_by_page(tables)[url, kind]


def get_listing_page_urls(tables, listing_url):
    return {
        listing_url,
        *(link.link_url for link in get_page_links(tables, listing_url, "page")),
    }


def get_available_downloads(tables, listing_url):
    downloads = (
        link
        for url in get_listing_page_urls(tables, listing_url)
        for link in get_page_links(tables, url, "download")
    )
    return [
        link.pick("link_date", "link_url", listing_url=listing_url)
        for link in downloads
    ]


def registered_offers(tables):
    listing_urls = {row.listing_url for row in tables.rows("feed_registry")}
    return [
        link
        for listing_url in listing_urls
        for link in get_available_downloads(tables, listing_url)
    ]


def resolved_requests(tables):
    url_by_company = {
        row.company: row.listing_url for row in tables.rows("feed_registry")
    }
    for request in tables.rows("download_requests"):
        listing_url = url_by_company.get(request.company)
        yield request.plus(
            listing_url=listing_url, agency=listing_url and listing_url.split("/")[-2]
        )


def get_requested_downloads(tables, requests):
    requested_keys = {
        (request.agency, link.link_date, link.link_url)
        for request in requests
        for link in get_available_downloads(tables, request.listing_url)
        if (request.start_date or link.link_date)
        <= link.link_date
        <= (request.end_date or link.link_date)
    }
    return [
        Record(zip(("agency", "link_date", "link_url"), key))
        for key in sorted(requested_keys)
    ]


def assign_file_names(links):
    for link in links:
        last_segment = link.link_url.rsplit("/", 1)[1]
        date = (
            link.link_date
            if last_segment == "latest"
            else _parse_date(last_segment, ["%Y-%m-%d"])
        )
        if urlsplit(link.link_url).netloc not in last_segment:
            stem = f"{date:%Y%m%d}" if date else last_segment
            yield link.plus(
                download_url=f"{link.link_url}/download", gtfs_file=f"{stem}.zip"
            )


def plan(tables):
    return list(
        assign_file_names(get_requested_downloads(tables, resolved_requests(tables)))
    )


def request_report(tables):
    parsed_urls = {anchor.url for anchor in anchors(tables)}
    for request in resolved_requests(tables):
        page_urls = (
            get_listing_page_urls(tables, request.listing_url)
            if request.listing_url
            else set()
        )
        missing_count = len(page_urls - parsed_urls)
        link_count = len(
            list(assign_file_names(get_requested_downloads(tables, [request])))
        )
        status = (
            "unknown_company"
            if not page_urls
            else "incomplete" if missing_count else "ok" if link_count else "no_links"
        )
        yield request.pick(
            "request_id",
            "agency",
            status=status,
            pages=len(page_urls),
            pages_missing=missing_count,
            links=link_count,
        )


def _bodies(tables):
    return get_latest_fetches(
        [row for row in tables.rows("download_responses") if row.content is not None],
        "download_url",
    )


def failures(tables):
    attempts = group_by_key(tables.rows("download_responses"), "download_url")
    responses = _bodies(tables)
    for row in plan(tables):
        attempt_count = len(attempts[row.key("download_url")])
        response = responses.get(row.key("download_url"))
        reason = (
            feeds.summarise(row.plus(content=response.content)).status
            if response
            else "no_body" if attempt_count else "not_tried"
        )
        if reason != "ok":
            link = row.pick("agency", "link_date", "link_url")
            yield link.plus(
                reason=reason,
                attempts=attempt_count,
                http_status=response and response.http_status,
            )


def resolve_name_collisions(downloads, stored_files):
    """Assign file names sequentially, appending "-1" to each stem until the name is unique within its agency."""
    used_keys = {file.key(*feeds.ARCHIVE_KEY) for file in stored_files}
    for row in sorted(downloads, key=lambda row: row.key("link_date", "link_url")):
        name = row.gtfs_file
        while (row.agency, name) in used_keys:
            name = name.removesuffix(".zip") + "-1.zip"
        used_keys.add((row.agency, name))
        yield row.plus(
            gtfs_file=name, action="added" if name == row.gtfs_file else "renamed"
        )


def store_after_downloads(tables, overwrite, start_empty=False, planned=None):
    default_fields = dict(action="kept", link_date=None, link_url=None)
    existing_files = (
        []
        if start_empty
        else [file.plus(**default_fields) for file in feeds.archives(tables)]
    )
    existing_by_key = index_by_key(existing_files, *feeds.ARCHIVE_KEY)
    responses = _bodies(tables)
    downloads = [
        row.plus(
            action=(
                "replaced"
                if row.key(*feeds.ARCHIVE_KEY) in existing_by_key
                else "added"
            )
        )
        for row in planned or plan(tables)
        if row.key("download_url") in responses
    ]
    store = dict(existing_by_key)
    for row in (
        downloads if overwrite else resolve_name_collisions(downloads, existing_files)
    ):
        archive_key = row.key(*feeds.ARCHIVE_KEY)
        content = responses[row.key("download_url")].content
        store[archive_key] = feeds.archive(
            *archive_key, content, **row.pick("action", "link_date", "link_url")
        )
    return list(store.values())


def refreshed_timeline(tables):
    rows = feeds.forward_rows(
        map(feeds.summarise, store_after_downloads(tables, overwrite=True))
    )
    return [row for row in rows if row.output == "resolved"]


def timeline_changes(tables):
    old = index_by_key(
        feeds.timeline(tables, "forward", "resolved"), *feeds.ARCHIVE_KEY
    )
    new = index_by_key(refreshed_timeline(tables), *feeds.ARCHIVE_KEY)
    for key, row in (old | new).items():
        before, after = (
            snapshot.get(key, Record()).without("position") for snapshot in (old, new)
        )
        if before != after:
            yield row.pick(
                *feeds.ARCHIVE_KEY,
                change=(
                    "updated"
                    if before and after
                    else "deleted" if before else "inserted"
                ),
                old_begin=before.get("real_begin_date"),
                old_end=before.get("real_end_date"),
                new_begin=after.get("real_begin_date"),
                new_end=after.get("real_end_date"),
            )


def crawl(tables):
    fetched_urls = {page.url for page in tables.rows("listing_pages")}
    for company in tables.rows("feed_registry"):
        queue = [(company.listing_url, 0)]
        seen = {company.listing_url}
        for url, depth in queue:
            new_urls = {
                link.link_url for link in get_page_links(tables, url, "page")
            } - seen
            seen |= new_urls
            queue += [(target, depth + 1) for target in new_urls]
            downloads = {
                link.key("link_date", "link_url")
                for link in get_page_links(tables, url, "download")
            }
            yield company.pick(
                "company",
                url=url,
                depth=depth,
                fetched=url in fetched_urls,
                download_links=len(downloads),
            )


def sightings(tables):
    occurrences = [
        link.plus(fetch=page.key("fetched_at", "fetch_id"))
        for page in tables.rows("listing_pages")
        for link in extract_links(extract_anchors(page))
        if link.kind == "download"
    ]
    for group in group_by_key(occurrences, "agency", "link_date", "link_url").values():
        fetches = sorted({link.fetch for link in group})
        link = group[0].pick("agency", "link_date", "link_url")
        yield link.plus(
            first_seen_at=fetches[0][0],
            last_seen_at=fetches[-1][0],
            fetches=len(fetches),
        )


def _parse_free_text_date(text, reference_date):
    """Parse a free-text date, supporting only the formats used by listings in the test tables."""
    days_ago = {"yesterday": 1, "3 weeks ago": 21}
    if text in days_ago:
        return reference_date - datetime.timedelta(days_ago[text])
    for date_format in ("%m.%d.%Y", "%d.%m.%Y", "%b %d, %Y", "%d %bt %Y", "%Y-%m-%d"):
        with contextlib.suppress(ValueError):
            return datetime.datetime.strptime(text or "", date_format).date()
    return None


def free_text_plan(tables):
    pages = get_latest_fetches(tables.rows("listing_pages"), "url")
    anchors_by_url = group_by_key(anchors(tables), "url")
    requested_keys = {
        row.key("agency", "link_date", "link_url") for row in plan(tables)
    }
    for request in resolved_requests(tables):
        for anchor in (
            anchor
            for url in get_listing_page_urls(tables, request.listing_url)
            for anchor in anchors_by_url[url,]
        ):
            date = _parse_free_text_date(
                anchor.text, pages[anchor.url,].fetched_at.date()
            )
            is_download_link = (
                anchor.css_class is None
                and anchor.href is not None
                and "p=" not in anchor.href
            )
            if (
                is_download_link
                and date
                and (request.start_date or date) <= date <= (request.end_date or date)
            ):
                requested_keys.add(
                    (
                        request.agency,
                        date,
                        "{}://{}".format(*urlsplit(anchor.url)) + anchor.href,
                    )
                )
    return list(
        assign_file_names(
            Record(zip(("agency", "link_date", "link_url"), key))
            for key in sorted(requested_keys)
        )
    )


def _fill_date_from_name(file):
    date_match = re.search(
        r"\d{4}-\d\d-\d\d|\d{4}_\d\d_\d\d|\d{4}\.\d\d\.\d\d", file.gtfs_file
    )
    date = date_match and feeds.parse_date(re.sub(r"\D", "", date_match[0]))
    return file.plus(gtfs_file_date=file.gtfs_file_date or date)


def caught_up_store(tables):
    stored_files = store_after_downloads(
        tables, overwrite=False, planned=free_text_plan(tables)
    )
    files = [feeds.summarise(_fill_date_from_name(file)) for file in stored_files]
    resolved = index_by_key(
        (row for row in feeds.backward_rows(files) if row.output == "resolved"),
        *feeds.ARCHIVE_KEY,
    )
    standard_plan = index_by_key(plan(tables), "agency", "link_date", "link_url")
    for file in files:
        timeline_row = resolved.get(file.key(*feeds.ARCHIVE_KEY), {})
        yield file.pick(
            *feeds.VERSION_COLUMNS[:3],
            "action",
            "link_url",
            "status",
            free_text=file.action != "kept"
            and file.key("agency", "link_date", "link_url") not in standard_plan,
            **{name: timeline_row.get(name) for name in ("position", "real_end_date")},
        )


def _parse_month_name_date(text):
    for date_format in ("%d-%b-%Y", "%d-%B-%Y", "%b-%d-%Y", "%B-%d-%Y"):
        with contextlib.suppress(ValueError):
            return datetime.datetime.strptime(
                re.sub("[_ ]", "-", text), date_format
            ).date()
    return None


def refreshed_folder(tables):
    dated_rows = (
        (row, _parse_month_name_date(row.gtfs_file.removesuffix(".zip")))
        for row in plan(tables)
    )
    planned = [
        row.plus(gtfs_file=f"{date:%Y%m%d}.zip") if date else row
        for row, date in dated_rows
    ]
    files = [
        feeds.summarise(
            file.plus(
                gtfs_file_date=file.gtfs_file_date
                or _parse_month_name_date(file.gtfs_file[:-4])
            )
        )
        for file in store_after_downloads(tables, overwrite=True, planned=planned)
        if not file.gtfs_file.startswith(".")
    ]
    resolved = index_by_key(
        (row for row in feeds.forward_rows(files) if row.output == "resolved"),
        *feeds.ARCHIVE_KEY,
    )
    for file in files:
        timeline_row = resolved.get(file.key(*feeds.ARCHIVE_KEY), {})
        window = {
            name: timeline_row.get(name)
            for name in ("position", "real_begin_date", "real_end_date", "gap")
        }
        yield file.pick(
            *feeds.VERSION_COLUMNS[:3], "action", "sha256", "status", **window
        )
