"""Plain Python reference implementations of jobs that SQL cannot express. Each maps a data directory to result rows."""

import itertools
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from decimal import Decimal
from html.parser import HTMLParser
from operator import itemgetter

import numpy as np

from tablon.functions.domains import ADVERT_KEYS, OPERATIONS, UNIT_TYPES
from tests.support.layouts import (
    RESULT_FIELDS,
    LISTING_KEYS,
    LIVE_COLUMNS,
    NUMERIC_COLUMNS,
    OWNER_KEYS,
    QUOTE_KEYS,
)
from tests.support.rows import Rows, read_input_rows

INVALID = object()
CRAWL = itemgetter("run_id", "region")
PAGE_ORDER = itemgetter("page_no", "request_id")
LINEAGE_COLUMNS = ("request_id", "item_no", "run_id", "region", "fetched_at")


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def only(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def read_latest_observations(data_dir: str, name: str) -> Rows:
    adverts = group_by(read_input_rows(data_dir, name), itemgetter("advert_id"))
    return [
        max(observations, key=itemgetter("seen_at"))
        for observations in adverts.values()
    ]


def contact(phone: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", phone or "")
    return digits[-9:] if len(digits) >= 9 else None


def cell(text: str | None) -> str | None:
    return None if text in ("", "None") else text


def parse_numeric_cell(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def quantile(values: list, probability: float):
    return sorted(values)[math.ceil(len(values) * probability) - 1]


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {}
    for src, dst in edges:
        if dst not in groups.get(src, ()):
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def is_irredundant_cover(chosen: list[str], sets: dict[str, set]) -> bool:
    cover_counts = Counter(item for name in chosen for item in sets[name])
    all_needed = all(
        any(cover_counts[item] == 1 for item in sets[name]) for name in chosen
    )
    return all_needed and set(cover_counts) == set().union(*sets.values())


def in_last_position(pairs: list[tuple]) -> dict:
    return {
        key: value
        for index, (key, value) in enumerate(pairs)
        if key not in dict(pairs[index + 1 :])
    }


def parse_json(text: str | None, object_pairs_hook: Callable = dict):
    """Parse JSON or return ``INVALID``. A duplicate key keeps its last value and, by default, its first position."""
    try:
        return json.loads(
            text or "", object_pairs_hook=object_pairs_hook, parse_constant=int
        )
    except ValueError:
        return INVALID


def get_nested(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value, key: str) -> list:
    return get_nested(value, key) if isinstance(get_nested(value, key), list) else []


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_number(value) -> float | None:
    is_number = re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", as_text(value) or ""
    )
    return float(value) if is_number else None


def responses(data_dir: str, object_pairs_hook: Callable = dict) -> Rows:
    """Return the deduplicated responses with their parsed ``document``, ``own_flag`` and ``elements``."""
    deduplicated = list(
        {
            row["request_id"]: row
            for row in read_input_rows(data_dir, "search_responses")
        }.values()
    )
    for row in deduplicated:
        row["document"] = (
            parse_json(row["body"], object_pairs_hook)
            if row["status"] == 200
            else INVALID
        )
        tabs = items(row["document"], "explore_tabs")
        flags = [
            get_nested(tab, "pagination_metadata", "has_next_page")
            for tab in reversed(tabs)
        ]
        row["good"] = isinstance(get_nested(row["document"], "explore_tabs"), list)
        row["own_flag"] = next((flag for flag in flags if isinstance(flag, bool)), None)
        row["elements"] = [
            x
            for tab in tabs
            for section in items(tab, "sections")
            for x in items(section, "listings")
        ]
    return deduplicated


def elements(
    data_dir: str, object_pairs_hook: Callable = dict
) -> Iterator[tuple[dict, object]]:
    """Yield the lineage columns and value of each listings element."""
    for response in responses(data_dir, object_pairs_hook):
        for item_no, element in enumerate(response["elements"], 1):
            yield only({**response, "item_no": item_no}, *LINEAGE_COLUMNS), element


def extract_field_texts(element) -> dict:
    texts = {
        name: path and as_text(get_nested(element, *path.split(".")))
        for name, _, path in RESULT_FIELDS
    }
    picture_url = texts["owner_pic"] and texts["owner_pic"].replace(
        "profile_x_medium", "profile_x_large"
    )
    url = f"https://portal.example/rooms/{texts['id'] or ''}?"
    return texts | {"source": "PORTAL", "owner_pic": picture_url, "url": url}


def load_listings_table(data_dir: str) -> Rows:
    rows = []
    for lineage, element in elements(data_dir):
        row = lineage | extract_field_texts(element)
        row |= {name: as_number(row[name]) for name in NUMERIC_COLUMNS}
        capacity = row["person_capacity"]
        rows.append(
            row
            | {
                "person_capacity": (
                    int(capacity)
                    if capacity is not None and capacity % 1 == 0
                    else None
                )
            }
        )
    return rows


def stream_listings(data_dir: str) -> Rows:
    return [
        only(row, *LINEAGE_COLUMNS, *LIVE_COLUMNS)
        for row in load_listings_table(data_dir)
    ]


def load_new_responses(data_dir: str) -> Rows:
    listings_by_run = group_by(load_listings_table(data_dir), itemgetter("run_id"))
    return [
        {
            "run_id": run_id,
            "responses": len(rows),
            "last_landed_at": max(row["landed_at"] for row in rows),
            "listing_rows": len(listings_by_run[run_id]),
            "distinct_listings": len(
                {row["id"] for row in listings_by_run[run_id]} - {None}
            ),
        }
        for run_id, rows in group_by(responses(data_dir), itemgetter("run_id")).items()
    ]


def harvest_listings_csv(data_dir: str) -> Rows:
    return result_lines(responses(data_dir))


def harvest_renamed_listings(data_dir: str) -> Rows:
    key_patterns = {
        "listing": [*LISTING_KEYS, "user"],
        "user": OWNER_KEYS,
        "pricing_quote": QUOTE_KEYS,
    }

    def lookup(parents: list, name: str, patterns: list[str]) -> list:
        members = [
            member
            for parent in parents
            if isinstance(parent, dict)
            for member in parent.items()
        ]
        return [
            value for key, value in members if match_key_pattern(key, patterns) == name
        ]

    def flatten(arrays: list) -> list:
        return [item for array in arrays if isinstance(array, list) for item in array]

    def normalize_keys(parents: list, patterns: list[str]) -> dict:
        matches = {
            pattern.lstrip("~"): lookup(parents, pattern.lstrip("~"), patterns)
            for pattern in patterns
        }
        return {
            name: (
                normalize_keys(values, key_patterns.get(name, ["amount"]))
                if name in (*key_patterns, "rate", "rate_with_service_fee")
                else [None, *values][-1]
            )
            for name, values in matches.items()
        }

    pages = list(
        {
            row["request_id"]: row
            for row in read_input_rows(data_dir, "renamed_responses")
        }.values()
    )
    for page in pages:
        tabs = (
            items(parse_json(page["body"]), "explore_tabs")
            if page["status"] == 200
            else []
        )
        flags = lookup(
            lookup(tabs, "pagination_metadata", ["~pagination_metadata"]),
            "has_next_page",
            ["~has_next_page"],
        )
        page["own_flag"] = not flags or flags[-1] not in (False, None, 0, "", [], {})
        listings = flatten(
            lookup(
                flatten(lookup(tabs, "sections", ["~sections"])),
                "listings",
                ["~listings"],
            )
        )
        page["elements"] = [
            normalize_keys([element], ["~listing", "~pricing_quote"])
            for element in listings
        ]
    return result_lines(pages)


def result_lines(parsed_responses: Rows) -> Rows:
    rows = []
    for (run_id, _), pages in group_by(parsed_responses, CRAWL).items():
        consecutive_errors = 0
        for page in sorted(pages, key=PAGE_ORDER):
            for element in page["elements"]:
                cells = {
                    name: text or ""
                    for name, text in extract_field_texts(element).items()
                }
                cells |= {
                    name: cells[name].replace(".", ",") for name in ("lat", "lng")
                }
                rows.append({"run_id": run_id} | cells)
            consecutive_errors = (
                consecutive_errors + 1
                if page["status"] is None or page["status"] >= 400
                else 0
            )
            if page["own_flag"] is False or consecutive_errors == 6:
                break
    return rows


def paging_cut(data_dir: str) -> Rows:
    rows = []
    for pages in group_by(responses(data_dir), CRAWL).values():
        has_next = within_cutoff = True
        for page in sorted(pages, key=PAGE_ORDER):
            has_next = has_next if page["own_flag"] is None else page["own_flag"]
            row = only(page, "request_id", "run_id", "region", "page_no", "own_flag")
            rows.append(row | {"has_next": has_next, "kept": within_cutoff})
            within_cutoff = within_cutoff and has_next
    return rows


def stream_crawl_progress(data_dir: str) -> Rows:
    rows = []
    for pages in group_by(responses(data_dir), CRAWL).values():
        valid_pages = {page["page_no"] for page in pages if page["good"]}
        last_page = min(
            (page["page_no"] for page in pages if page["own_flag"] is False),
            default=None,
        )
        complete = last_page is not None and all(
            page_no in valid_pages for page_no in range(1, last_page + 1)
        )
        progress = {
            "responses": len(pages),
            "good_pages": len(valid_pages),
            "last_page": last_page,
            "complete": complete,
        }
        rows.append(only(pages[0], "run_id", "region") | progress)
    return rows


def unreadable_responses(data_dir: str) -> Rows:
    rows = []
    for response in responses(data_dir):
        if response["status"] == 200 and not response["good"]:
            body = response["body"] or ""
            reason = "malformed" if response["document"] is INVALID else "no_tabs"
            error_details = {
                "reason": reason if body.strip(" \t\r\n") else "empty",
                "body_chars": len(body),
            }
            rows.append(
                only(response, "request_id", "run_id", "region", "page_no")
                | error_details
            )
    return rows


def match_key_pattern(key: str, patterns: list[str]) -> str | None:
    matches = [
        pattern
        for pattern in patterns
        if (pattern[1:] in key if pattern[0] == "~" else pattern == key)
    ]
    return matches[0].lstrip("~") if matches else None


def find_last_matching_keys(members, patterns: list[str]) -> dict[str, str]:
    """Map each pattern to the last key in a JSON object that resolves to it."""
    keys = members if isinstance(members, dict) else ()
    return {
        pattern: key for key in keys if (pattern := match_key_pattern(key, patterns))
    }


def extract_values_by_pattern(members, patterns: list[str]) -> dict:
    matches = find_last_matching_keys(members, patterns)
    return {
        name: as_text(get_nested(members, matches.get(name)))
        for name in (pattern.lstrip("~") for pattern in patterns)
    }


def loose_key_listings(data_dir: str) -> Rows:
    return [
        only(lineage, "request_id", "item_no")
        | extract_values_by_pattern(get_nested(element, "listing"), LISTING_KEYS)
        for lineage, element in elements(data_dir)
    ]


def loose_key_quotes(data_dir: str) -> Rows:
    rows = []
    for lineage, element in elements(data_dir):
        quote = extract_values_by_pattern(
            get_nested(element, "pricing_quote"), QUOTE_KEYS
        )
        quote |= {
            rate: as_text(get_nested(parse_json(quote[rate]), "amount"))
            for rate in ("rate", "rate_with_service_fee")
        }
        owner = extract_values_by_pattern(
            get_nested(element, "listing", "user"), OWNER_KEYS
        )
        rows.append(
            only(lineage, "request_id", "item_no")
            | quote
            | {f"user_{name}": owner[name] for name in owner}
        )
    return rows


def loose_key_conflicts(data_dir: str) -> Rows:
    conflicts = [
        (pattern, key, pattern in element["listing"], lineage["fetched_at"])
        for lineage, element in elements(data_dir, in_last_position)
        for pattern, key in find_last_matching_keys(
            get_nested(element, "listing"), LISTING_KEYS
        ).items()
        if key != pattern
    ]
    return [
        {
            "pattern": pattern,
            "winning_key": key,
            "elements": len(occurrences),
            "shadowed": sum(map(itemgetter(2), occurrences)),
            "first_seen": min(map(itemgetter(3), occurrences)),
        }
        for (pattern, key), occurrences in group_by(conflicts, itemgetter(0, 1)).items()
    ]


def listing_key_census(data_dir: str) -> Rows:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    fetch_times = defaultdict(list)
    for (lineage, element), parent in itertools.product(
        elements(data_dir), ["listing", "pricing_quote"]
    ):
        if isinstance(get_nested(element, parent), dict):
            for key, value in element[parent].items():
                fetch_times[parent, key, json_types.get(type(value), "null")].append(
                    lineage["fetched_at"]
                )
    return [
        dict(
            zip(["parent", "key_name", "json_type"], key),
            elements=len(ts),
            first_seen=min(ts),
            last_seen=max(ts),
        )
        for key, ts in fetch_times.items()
    ]


def load_listings_with_id(data_dir: str) -> Rows:
    return [row for row in load_listings_table(data_dir) if row["id"] is not None]


def listing_ids_by_region(data_dir: str) -> dict[str, set[str]]:
    listings_by_region = group_by(load_listings_with_id(data_dir), itemgetter("region"))
    return {
        region: {row["id"] for row in rows}
        for region, rows in listings_by_region.items()
    }


def place_overlap(data_dir: str) -> Rows:
    return [
        {
            "region_a": region_a,
            "region_b": region_b,
            "listings_a": len(a),
            "listings_b": len(b),
            "shared": len(a & b),
            "jaccard": len(a & b) / len(a | b),
        }
        for (region_a, a), (region_b, b) in itertools.combinations(
            sorted(listing_ids_by_region(data_dir).items()), 2
        )
        if a & b
    ]


def crawl_capture_ratio(data_dir: str) -> Rows:
    log = read_input_rows(data_dir, "request_log")
    reported_totals = group_by(
        (row for row in log if row["status"] == 200 and row["total_items"] is not None),
        CRAWL,
    )
    listings_by_crawl = group_by(load_listings_table(data_dir), CRAWL)
    rows = []
    for crawl_key, pages in group_by(responses(data_dir), CRAWL).items():
        captured_count = len(
            {row["id"] for row in listings_by_crawl[crawl_key]} - {None}
        )
        reported_count = max(
            (row["total_items"] for row in reported_totals[crawl_key]), default=None
        )
        metrics = {
            "elements": len(listings_by_crawl[crawl_key]),
            "captured": captured_count,
            "announced": reported_count,
            "ratio": (
                captured_count / reported_count if (reported_count or 0) > 0 else None
            ),
            "complete": (
                None
                if reported_count is None
                else captured_count * 20 >= reported_count * 19
            ),
        }
        rows.append(only(pages[0], "run_id", "region") | metrics)
    return rows


def crawl_listing_changes(data_dir: str) -> Rows:
    def get_min_prices(crawl_rows: Rows) -> dict:
        return {
            listing_id: min(
                (row["price"] for row in observations if row["price"] is not None),
                default=None,
            )
            for listing_id, observations in group_by(
                crawl_rows, itemgetter("id")
            ).items()
        }

    rows = []
    for region, listings in group_by(
        load_listings_with_id(data_dir), itemgetter("region")
    ).items():
        crawls = group_by(
            sorted(listings, key=itemgetter("fetched_at", "run_id")),
            itemgetter("run_id"),
        )
        for previous_run_id, run_id in itertools.pairwise(crawls):
            old_prices = get_min_prices(crawls[previous_run_id])
            new_prices = get_min_prices(crawls[run_id])
            for listing_id in old_prices | new_prices:
                change = (
                    "new"
                    if listing_id not in old_prices
                    else "gone" if listing_id not in new_prices else "repriced"
                )
                prices = {
                    "old_price": old_prices.get(listing_id),
                    "new_price": new_prices.get(listing_id),
                }
                if change != "repriced" or len(set(prices.values()) - {None}) == 2:
                    row = {
                        "region": region,
                        "run_id": run_id,
                        "id": listing_id,
                        "previous_run_id": previous_run_id,
                    }
                    rows.append(row | {"change": change} | prices)
    return rows


def recrawl_priorities(data_dir: str) -> Rows:
    change_counts = Counter(row["region"] for row in crawl_listing_changes(data_dir))
    start_times = defaultdict(list)
    for (_, region), listings in group_by(
        load_listings_with_id(data_dir), CRAWL
    ).items():
        start_times[region].append(min(row["fetched_at"] for row in listings))
    as_of = max(map(max, start_times.values()), default=None)
    day = timedelta(days=1)
    rows = []
    for region, times in start_times.items():
        first, last = min(times), max(times)
        rate = change_counts[region] / ((last - first) / day) if first < last else None
        crawl_stats = {
            "region": region,
            "crawls": len(times),
            "first_crawled": first,
            "last_crawled": last,
        }
        change_stats = {
            "changes": change_counts[region],
            "changes_per_day": rate,
            "idle_days": (as_of - last) / day,
        }
        rows.append(
            crawl_stats
            | change_stats
            | {"expected_changes": rate and rate * change_stats["idle_days"]}
        )
    return rows


def upsert_current_listings(data_dir: str) -> Rows:
    exports = {
        row["line_id"]: row for row in read_input_rows(data_dir, "listing_exports")
    }.values()
    listings = stream_listings(data_dir)
    observations = [
        *(
            row
            | {
                "rank": (row["written_at"], 0, row["line_id"]),
                "price": parse_numeric_cell(row["price"]),
            }
            for row in exports
        ),
        *(
            row | {"rank": (row["fetched_at"], 1, row["request_id"], row["item_no"])}
            for row in listings
        ),
    ]
    return [
        {
            "id": listing_id,
            "first_seen": rows[0]["rank"][0],
            "last_seen": rows[-1]["rank"][0],
            "sightings": len(rows),
        }
        | {
            name: cell(rows[-1][name])
            for name in ("city", "room_type_category", "rate_type", "price")
        }
        for listing_id, rows in group_by(
            sorted(observations, key=itemgetter("rank")), itemgetter("id")
        ).items()
        if cell(listing_id) is not None
    ]


def read_outbox(data_dir: str) -> Rows:
    """Return the outbox rows ordered by ``seq``, with their decoded ``text`` and parsed ``document``."""
    rows = sorted(read_input_rows(data_dir, "advert_outbox"), key=itemgetter("seq"))
    for row in rows:
        row["text"], encoded = row["advert_json"], row["advert_bytes"]
        if (
            row["text"] is None
            and encoded is not None
            and encoded.decode(errors="ignore").encode() == encoded
        ):
            row["text"] = encoded.decode()
        row["document"] = parse_json(row["text"])
    return rows


def validate_document(document) -> str:
    if not isinstance(document, dict):
        return "unreadable"
    if not set(ADVERT_KEYS) <= set(document):
        return "missing_keys"
    if document["typeId"] not in UNIT_TYPES:
        return "bad_unit_type"
    operations = [
        get_nested(transaction, "operation")
        for transaction in items(document, "transactions")
    ]
    return (
        "ok"
        if operations and all(operation in OPERATIONS for operation in operations)
        else "bad_operation"
    )


def load_advert_documents(data_dir: str) -> Rows:
    def get_min_price(document, operation: str) -> float | None:
        prices = [
            txn.get("price")
            for txn in items(document, "transactions")
            if txn["operation"] == operation
        ]
        return min(
            (float(price) for price in prices if type(price) in (int, float)),
            default=None,
        )

    rows = []
    for row in read_outbox(data_dir):
        validation_status = validate_document(row["document"])
        document = row["document"] if validation_status == "ok" else None
        values = {
            "advert_key": as_text(get_nested(document, "id")),
            "unit_type": get_nested(document, "typeId"),
            "city": as_text(get_nested(document, "address", "city")),
            "buy_price": get_min_price(document, "BUY"),
            "rent_price": get_min_price(document, "RENT"),
        }
        rows.append({"seq": row["seq"], "verdict": validation_status} | values)
    return rows


def advert_missing_keys(data_dir: str) -> Rows:
    runs = group_by(
        (row for row in read_outbox(data_dir) if isinstance(row["document"], dict)),
        itemgetter("run_id"),
    )
    return [
        {
            "run_id": run_id,
            "key_name": key,
            "documents": len(rows),
            "absent": sum(key not in row["document"] for row in rows),
            "null_valued": sum(row["document"].get(key, "") is None for row in rows),
        }
        for (run_id, rows), key in itertools.product(runs.items(), ADVERT_KEYS)
    ]


def resend_refused_adverts(data_dir: str) -> Rows:
    receipts = sorted(
        read_input_rows(data_dir, "delivery_receipts"),
        key=itemgetter("sent_at", "receipt_id"),
    )
    latest_receipts = {
        (receipt["run_id"], receipt["batch_no"]): receipt for receipt in receipts
    }
    rows = []
    for run_id, run_rows in group_by(
        read_outbox(data_dir), itemgetter("run_id")
    ).items():
        rejected = []
        for index, row in enumerate(
            sorted(
                (row for row in run_rows if row["text"] is not None),
                key=itemgetter("seq"),
            )
        ):
            receipt, key = latest_receipts.get((run_id, index // 100), {}), as_text(
                get_nested(row["document"], "id")
            )
            if (
                receipt.get("status") == 200
                and key is not None
                and key in (receipt["rejected_ids"] or [])
            ):
                lineage = only(row, "seq", "run_id") | only(
                    receipt, "batch_no", "receipt_id"
                )
                rejected.append(
                    dict(
                        lineage,
                        advert_key=key,
                        document=row["text"],
                        resend_batch_no=len(rejected) // 100,
                    )
                )
        rows += rejected
    return rows


def failed_lines(data_dir: str) -> dict[tuple[int, int], str]:
    """Return the single-line payload of each undelivered batch, keyed by run ID and batch number."""
    receipts = sorted(
        read_input_rows(data_dir, "delivery_receipts"),
        key=itemgetter("sent_at", "receipt_id"),
    )
    statuses = {
        (receipt["run_id"], receipt["batch_no"]): receipt["status"]
        for receipt in receipts
    }
    lines = {}
    for run_id, rows in group_by(read_outbox(data_dir), itemgetter("run_id")).items():
        texts = [row["text"] for row in rows if row["text"] is not None]
        for batch_no, start in enumerate(range(0, len(texts), 100)):
            if statuses.get((run_id, batch_no)) != 200:
                lines[run_id, batch_no] = re.sub(
                    "[\r\n]", " ", f"[{','.join(texts[start : start + 100])}]"
                )
    return lines


def replay_failed_batches(data_dir: str) -> Rows:
    rows = []
    for (run_id, batch_no), line in failed_lines(data_dir).items():
        adverts = parse_json(line)
        for position, advert in (
            [(0, None)] if adverts is INVALID else enumerate(adverts, 1)
        ):
            row = {
                "run_id": run_id,
                "batch_no": batch_no,
                "position": position,
                "readable": position > 0,
            }
            rows.append(row | {"advert_key": as_text(get_nested(advert, "id"))})
    return rows


def trimmed_reference_prices(data_dir: str) -> Rows:
    def get_group_key(advert: dict) -> tuple:
        return (
            *((advert[name] or "").strip(" ").lower() for name in ("brand", "model")),
            advert["made_year"],
        )

    priced = (
        advert
        for advert in read_latest_observations(data_dir, "used_adverts")
        if (advert["price"] or 0) > 0
    )
    rows = []
    for (brand, model, made_year), adverts in group_by(priced, get_group_key).items():
        if brand and model:
            inliers, iterations = trim_outliers([advert["price"] for advert in adverts])
            row = {
                "brand": brand,
                "model": model,
                "made_year": made_year,
                "adverts": len(adverts),
                "kept": len(inliers),
            }
            prices = {
                "low_price": min(inliers),
                "high_price": max(inliers),
                "reference_price": float(sum(inliers) / len(inliers)),
            }
            rows.append(row | {"rounds": iterations} | prices)
    return rows


def trim_outliers(values: list) -> tuple[list, int]:
    """Remove IQR outliers until none remain. Return the inliers and the number of iterations that removed values."""
    for iterations in itertools.count():
        q1, q3 = quantile(values, 0.25), quantile(values, 0.75)
        margin = Decimal("1.5") * (q3 - q1)
        inliers = [value for value in values if q1 - margin <= value <= q3 + margin]
        if inliers == values:
            return inliers, iterations
        values = inliers


def repeat_price_index(data_dir: str) -> Rows:
    """Compute a monthly price index by least squares on log prices, with listing and month fixed effects."""
    log_prices = defaultdict(list)
    for line in {
        row["line_id"]: row for row in read_input_rows(data_dir, "listing_exports")
    }.values():
        if (
            line["rate_type"] == "nightly"
            and cell(line["id"]) is not None
            and (parse_numeric_cell(line["price"]) or 0) > 0
        ):
            log_prices[line["id"], line["written_at"].date().replace(day=1)].append(
                math.log(float(line["price"]))
            )
    months_per_listing = Counter(listing_id for listing_id, _ in log_prices)
    listings_per_month = Counter(month for _, month in log_prices)
    repeats_per_month = Counter(
        month for listing_id, month in log_prices if months_per_listing[listing_id] > 1
    )

    features = [*months_per_listing, *listings_per_month]
    design = np.array(
        [[feature in pair for feature in features] for pair in log_prices], dtype=float
    )
    effects = dict(
        zip(
            features,
            np.linalg.lstsq(
                design, [np.mean(x) for x in log_prices.values()], rcond=1e-9
            )[0],
        )
    )
    base_month = min(repeats_per_month)
    connected = {base_month}
    for _ in listings_per_month:
        connected |= {
            node for pair in log_prices if connected & set(pair) for node in pair
        }
    return [
        {
            "month": month,
            "listings": count,
            "repeat_listings": repeats_per_month[month],
            "price_index": (
                100 * math.exp(effects[month] - effects[base_month])
                if month in connected
                else None
            ),
        }
        for month, count in listings_per_month.items()
    ]


class FirstTextParser(HTMLParser):
    """Collects the text after the first title, the first h1 in an article and the first div of class ad."""

    def __init__(self):
        super().__init__()
        self.texts = {}
        self.collecting = None
        self.open_articles = 0

    def handle_starttag(self, tag, attrs):
        self.open_articles += tag == "article"
        matches = {
            "title": tag == "title",
            "heading": tag == "h1" and self.open_articles > 0,
            "advert_text": tag == "div"
            and "ad" in (dict(attrs).get("class") or "").split(),
        }
        self.collecting = next(
            (
                name
                for name, match in matches.items()
                if match and name not in self.texts
            ),
            None,
        )
        self.texts[self.collecting] = ""

    def handle_endtag(self, tag):
        self.open_articles -= tag == "article" and self.open_articles > 0
        self.collecting = None

    def handle_data(self, data):
        if self.collecting:
            self.texts[self.collecting] += data


def page_first_text(data_dir: str) -> Rows:
    rows = []
    for page in read_input_rows(data_dir, "pages"):
        parser = FirstTextParser()
        parser.feed(page["html"] or "")
        parser.close()
        texts = {
            name: parser.texts.get(name) or None
            for name in ("title", "heading", "advert_text")
        }
        rows.append(only(page, "page_id") | texts)
    return rows
