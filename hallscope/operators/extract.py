"""Turn landed HTML pages into typed rows, entirely with native expressions.

Detail pages (one per hall-day fetch) carry a title with the page date, a
summary table (総差枚, 平均差枚, 平均G数, 勝率) and a unit table
(``#all_data_table``, one row per machine unit).  Listing pages carry dated
links to detail pages and a link to the next listing page.

Design:

* Parsing is a *narrow* transformation: every page is parsed on its own in
  one projection (regular expressions, ``transform``/``aggregate`` higher-
  order functions), inside whole-stage code generation, with no Python and
  no shuffle.  The HTML column is dropped right after parsing, so nothing
  downstream (dedup, joins) ever moves page text across the network.
* Which rows repeat a page is read from the ids alone (:func:`first_copies`),
  so neither HTML nor unit tables are shuffled to drop them.
* A page that cannot be stored gets a ``reject_reason``; callers split good
  pages from the quarantine with a filter instead of raising.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallscope.functions.calendar import weekday_label
from hallscope.functions.text import SPACE_CLASS, ascii_digits, clean_int, element_text, has_markup, is_blank, last_digit
from hallscope.operators.sizing import broadcast_if_small

# ------------------------------------------------------------------ patterns


#: An attribute name starts after white space, a quote or a slash, so ``data-class`` is not ``class``.
_ATTRIBUTE_START = r"""(?<=[\s"'/])"""


def _class_has(name: str) -> str:
    """Attribute test: the class list, quoted or not, contains ``name`` as a whole token."""
    quoted = "|".join(rf"{q}(?:[^{q}]*\s)?{name}(?:\s[^{q}]*)?{q}" for q in "\"'")
    return rf"{_ATTRIBUTE_START}class\s*=\s*(?:{quoted}|{name}(?=[\s>]|\z))"


def _id_is(name: str) -> str:
    """Attribute test: the id, quoted or not, is ``name``."""
    return rf"""{_ATTRIBUTE_START}id\s*=\s*(?:"{name}"|'{name}'|{name}(?=[\s>]|\z))"""


def _element(tag: str, attr_test: str = "") -> str:
    """First element ``tag`` whose opening tag passes ``attr_test``; group 1
    is its inner HTML (up to the first closing tag of the same name).

    The text is passed over from one ``<`` to the next, never back, which takes
    far fewer steps than trying the closing tag at every character."""
    inner = rf"[^<]*+(?:<(?!/{tag}\s*>)[^<]*+)*+"
    return rf"(?i)<{tag}\b[^>]*{attr_test}[^>]*>({inner})</{tag}\s*>"


TITLE_RE = _element("h1", _class_has("entry-title"))
SUMMARY_TABLE_RE = _element("table", _class_has("total_get_medals_table"))
DETAIL_TABLE_RE = _element("table", _id_is("all_data_table"))
THEAD_RE, TBODY_RE, TR_RE, TH_RE, TD_RE = map(_element, ("thead", "tbody", "tr", "th", "td"))
ROW_OPEN_RE = r"(?i)<tr\b[^>]*>"
SPACE_BY_TAG_RE = rf">{SPACE_CLASS}|{SPACE_CLASS}<"
BODY_CELL_RE = r"(?i)<t[dh]\b[^>]*>([^<]*+(?:<(?!/?t[dh]\b)[^<]*+)*+)"
# A date anywhere in the title: four digits, '/' or '-', two digits, '/' or '-', two digits.
TITLE_DATE_RE = r"([0-9]{4})[/-]([0-9]{2})[/-]([0-9]{2})"
# Win-rate cell: 'P%(W/U)' or just 'P%'.
WIN_FULL_RE = r"([0-9.]+)%\(([0-9]+)/([0-9]+)\)"
WIN_PCT_RE = r"([0-9.]+)%"
DECIMAL_RE = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

DATE_TABLE_OPEN_RE = rf"(?is)<div\b[^>]*{_class_has('date-table')}[^>]*>(.*)$"
ID_TABLE_RE = _element("table", _id_is("table"))
TABLE_ROW_OPEN_RE = rf"(?is)<div\b[^>]*{_class_has('table-row')}[^>]*>"
COMMENT_RE = r"(?s)<!--.*?-->"
ANCHOR_RE = r"(?is)<a\b([^>]*)>(.*?)</a\s*>"
# href as an attribute of its own (not data-href): up to the quote that opened it, or to white space; one group each.
HREF_RE = r"""(?is)(?:^|[\s"'/])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))"""
NEXT_ANCHOR_RE = rf"(?is)<a\b([^>]*{_class_has('next')}[^>]*)>"
LIST_DATE_RE = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})"

#: Headers the unit table must have, by output column.
REQUIRED_HEADERS = {
    "machine_name": "機種名",
    "unit_number": "台番号",
    "games": "G数",
    "difference": "差枚",
    "bb_count": "BB",
    "rb_count": "RB",
}
#: Headers that may be absent (older pages lack the last two).
OPTIONAL_HEADERS = {
    "composite_probability": "合成確率",
    "bb_probability": "BB確率",
    "rb_probability": "RB確率",
}
UNIT_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS
#: Summary-table headers.
SUMMARY_HEADERS = {
    "total_difference": "総差枚",
    "avg_difference": "平均差枚",
    "avg_games": "平均G数",
    "win_rate": "勝率",
}

#: Reject reasons in the order they are tested.
REJECT_REASONS = ("no_title_date", "no_summary_table", "no_detail_table", "no_thead",
                  "no_tbody", "missing_header", "bad_win_rate", "empty_machine_name")


# ------------------------------------------------------------------ helpers

def without_comments(html: Column) -> Column:
    return F.when(F.contains(html, F.lit("<!--")), F.regexp_replace(html, COMMENT_RE, "")).otherwise(html)


def _match(html: Column, pattern: str) -> Column:
    """The whole first match of ``pattern``, null when it does not occur.
    One pass over the text; further patterns then run on the (smaller) match."""
    return F.regexp_substr(html, F.lit(pattern))


def _found(html: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when the pattern does not occur."""
    return F.regexp_extract(_match(html, pattern), pattern, 1)


def _href(attributes: Column) -> Column:
    """The link target of a tag as written; null without one."""
    return F.when(attributes.rlike(HREF_RE), F.concat(*[F.regexp_extract(attributes, HREF_RE, k) for k in (1, 2, 3)]))


def _texts(fragment: Column, pattern: str, group: int = 1) -> Column:
    """Element texts of every match of ``pattern`` in a fragment."""
    return F.transform(F.regexp_extract_all(fragment, F.lit(pattern), group), element_text)


def _last_value(keys: Column, values: Column, key: str) -> Column:
    """Value paired with ``key`` when two lists are zipped by position (the
    shorter list truncates, a repeated key keeps its last pair); null if the
    key is absent.  Done with arrays so it never depends on map settings."""
    n = F.least(F.size(keys), F.size(values))
    k = F.slice(keys, 1, n)
    from_end = F.array_position(F.reverse(k), F.lit(key))
    return F.when(from_end > 0, F.try_element_at(values, (n - from_end + 1).cast("int")))


def _places(headers: Column) -> Column:
    """0-based index of the first header equal to each name of ``UNIT_HEADERS``; -1 if absent."""
    return F.transform(F.array(*map(F.lit, UNIT_HEADERS.values())), lambda name: (F.array_position(headers, name) - 1).cast("int"))


def _cell(cells: Column, name: str) -> Column:
    """The cell below the header of output column ``name``; null without one."""
    return F.get(cells, F.get("places", F.lit(list(UNIT_HEADERS).index(name))))


def table_cells(body: Column) -> Column:
    """Cell texts of every ``tr`` of a table body, as ``array<array<string>>``.

    A row or cell reaches to its closing tag or to where the next one starts.
    Where no white space stands beside a tag, cells of plain text are taken as they are."""
    def cells(text: Callable[[Column], Column]) -> Column:
        rows = F.filter(F.split(body, ROW_OPEN_RE), lambda _, i: i > 0)  # the first piece is text outside any row
        return F.transform(rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(BODY_CELL_RE), 1), text))

    return F.when(body.rlike(SPACE_BY_TAG_RE), cells(element_text)).otherwise(
        cells(lambda c: F.when(has_markup(c), element_text(c)).otherwise(c)))


def win_rate_parts(cell: Column) -> Column:
    """Struct(rate, wins, units, ok) from a 勝率 cell.

    'P%(W/U)' gives P/100, W, U; 'P%' gives P/100, 0, 0; anything else 0, 0, 0.
    A P that is not a decimal number (1.2.3) gives ok = false and nulls."""
    c = ascii_digits(F.coalesce(cell, F.lit("")))
    full = c.rlike(WIN_FULL_RE)
    pct = c.rlike(WIN_PCT_RE)
    p = (F.when(full, F.regexp_extract(c, WIN_FULL_RE, 1))
         .when(pct, F.regexp_extract(c, WIN_PCT_RE, 1)))
    ok = p.isNull() | p.rlike(DECIMAL_RE)
    rate = F.when(p.isNull(), F.lit(0.0)).otherwise(p.try_cast("double") / 100.0)
    wins = F.when(full, F.regexp_extract(c, WIN_FULL_RE, 2).try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    units = F.when(full, F.regexp_extract(c, WIN_FULL_RE, 3).try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.struct(F.when(ok, rate).alias("rate"), F.when(ok, wins).alias("wins"),
                    F.when(ok, units).alias("units"), ok.alias("ok"))


def title_date(title: Column) -> Column:
    """First YYYY[/-]MM[/-]DD in the title as a DATE; null when absent or not
    a real calendar date."""
    t = ascii_digits(title)
    iso = F.concat_ws("-", *[F.regexp_extract(t, TITLE_DATE_RE, i) for i in (1, 2, 3)])
    return F.when(t.rlike(TITLE_DATE_RE), F.try_to_date(iso, "yyyy-MM-dd"))


def listed_date(text: Column) -> Column:
    """A listing date text 'YYYY/MM/DD' as a DATE; null if not a real date."""
    return F.try_to_date(text, "yyyy/MM/dd")


# -------------------------------------------------------------- detail pages

def spread_small_input(pages: DataFrame) -> DataFrame:
    """Spread a page scan over every core when it arrives in fewer tasks.

    Parsing costs CPU per byte, so a small table stored as one file would be
    parsed by one task.  A scan has fewer partitions than the cluster has
    cores only when it is small (each partition holds at most
    ``spark.sql.files.maxPartitionBytes``), so only then is it repartitioned
    round-robin; a large input is parsed where it is read, with no shuffle
    of page text."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(2 * cores)
    return pages


def parse_detail_pages(pages: DataFrame, spread: bool = True) -> DataFrame:
    """Parse every detail page into typed pieces; one row per input row.

    ``spread`` applies :func:`spread_small_input` to ``pages``; callers that
    filter a scan with a join first spread the scan themselves and pass
    False (counting the partitions of a join plan would run its stages).

    Output columns: page_id, hall_id, listed_date, url, fetched_at, title,
    page_date, listed, date_mismatch, has_summary, sum_headers, sum_cells,
    win (struct), has_detail, has_thead, has_tbody, headers, rows
    (array of cell-text arrays), reject_reason, units (:func:`unit_array`).
    The HTML is not kept.

    What several later columns need is a column of its own first, so that it
    is computed once a page.
    """
    page = ["page_id", "hall_id", "listed_date", "url", "fetched_at"]
    p = (spread_small_input(pages) if spread else pages).select(*page, without_comments(F.col("html")).alias("html"))
    p = p.select(
        *page,
        _found(F.col("html"), TITLE_RE).alias("_title"),
        _match(F.col("html"), SUMMARY_TABLE_RE).alias("_summary"),
        _match(F.col("html"), DETAIL_TABLE_RE).alias("_detail"),
    )
    p = p.withColumn("title", element_text("_title")).select(
        "*",
        title_date(F.col("title")).alias("page_date"),
        listed_date(F.col("listed_date")).alias("listed"),
        _texts(F.col("_summary"), TH_RE).alias("sum_headers"),
        _texts(F.col("_summary"), TD_RE).alias("sum_cells"),
        _match(F.col("_detail"), THEAD_RE).alias("_thead"),
        _match(F.col("_detail"), TBODY_RE).alias("_tbody"),
    )
    p = p.select(
        "*",
        F.coalesce(_last_value(F.col("sum_headers"), F.col("sum_cells"), SUMMARY_HEADERS["win_rate"]),
                   F.lit("")).alias("win_cell"),
        _texts(F.col("_thead"), TH_RE).alias("headers"),
        table_cells(F.col("_tbody")).alias("rows"),
    )
    p = p.withColumns({"win": win_rate_parts(F.col("win_cell")), "places": _places(F.col("headers"))})
    return p.select(
        "page_id", "hall_id", "listed_date", "url", "fetched_at", "title", "page_date", "listed",
        (F.col("page_date").isNotNull() & F.col("listed").isNotNull()
         & (F.col("page_date") != F.col("listed"))).alias("date_mismatch"),
        F.col("_summary").isNotNull().alias("has_summary"), "sum_headers", "sum_cells",
        "win_cell", "win",
        F.col("_detail").isNotNull().alias("has_detail"),
        F.col("_thead").isNotNull().alias("has_thead"),
        F.col("_tbody").isNotNull().alias("has_tbody"),
        "headers", "rows", _reject_reason().alias("reject_reason"), unit_array().alias("units"),
    ).transform(_computed_once)


def _computed_once(parsed: DataFrame) -> DataFrame:
    """``parsed`` as it is, but later filters on its columns stay behind it.

    The planner would otherwise move them before the parse and repeat its
    expressions there; it never moves a filter past a generated row id."""
    return parsed.withColumn("_row", F.monotonically_increasing_id()).where("_row >= 0").drop("_row")


def _has_blank_machine_row() -> Column:
    return F.exists(F.col("rows"), lambda cells: (
        (F.size(cells) >= F.size("headers"))
        & is_blank(_cell(cells, "machine_name"))))


def _reject_reason() -> Column:
    headers = F.col("headers")
    missing = F.lit(False)
    for h in REQUIRED_HEADERS.values():
        missing = missing | ~F.array_contains(headers, F.lit(h))
    return (F.when(F.col("page_date").isNull(), "no_title_date")
            .when(F.col("_summary").isNull(), "no_summary_table")
            .when(F.col("_detail").isNull(), "no_detail_table")
            .when(F.col("_thead").isNull(), "no_thead")
            .when(F.col("_tbody").isNull(), "no_tbody")
            .when(missing, "missing_header")
            .when(~F.col("win.ok"), "bad_win_rate")
            .when(_has_blank_machine_row(), "empty_machine_name"))


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One row per page_id of parsed rows that a filter has already made few;
    a whole table goes through :func:`first_copies` before it is parsed."""
    return parsed.dropDuplicates(["page_id"])


def first_copies(pages: DataFrame) -> DataFrame:
    """A table of landed pages, read from its files, with one row per page_id.

    Repeated ids and the file position of their first row are found by reading
    the id column alone; every other copy is dropped where it is read.  Small
    scans come back spread over the cores."""
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place")
    repeated = (pages.select(F.col("page_id").alias("_id"), place).groupBy("_id")
                .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    placed = spread_small_input(pages.select("*", place))
    return (placed.join(broadcast_if_small(repeated), F.col("page_id") == F.col("_id"), "left")
            .where(F.col("_first").isNull() | (F.col("_first") == F.col("_place")))
            .select(*pages.columns))


def summaries_from_pages(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Daily summary figures of non-rejected parsed pages, stored under the
    title date; one row per page (plus the ``extra`` columns as they are)."""
    h, c = F.col("sum_headers"), F.col("sum_cells")
    return (parsed.where(F.col("reject_reason").isNull())
            .select("page_id", "hall_id",
                    F.col("page_date").alias("date"),
                    weekday_label("page_date").alias("day_of_week"),
                    clean_int(_last_value(h, c, SUMMARY_HEADERS["total_difference"])).alias("total_difference"),
                    clean_int(_last_value(h, c, SUMMARY_HEADERS["avg_difference"])).alias("avg_difference"),
                    clean_int(_last_value(h, c, SUMMARY_HEADERS["avg_games"])).alias("avg_games"),
                    F.col("win.rate").alias("win_rate"),
                    F.col("win.wins").alias("win_units"),
                    F.col("win.units").alias("total_units"), *extra))


def _is_excluded_machine(name: Column) -> Column:
    """Pachinko rows: the name contains パチンコ or starts with ASCII 'P' or 'e'."""
    return F.contains(name, F.lit("パチンコ")) | name.startswith("P") | name.startswith("e")


def units_from_pages(parsed: DataFrame) -> DataFrame:
    """Unit rows of non-rejected parsed pages, one per kept body row (:func:`unit_array`)."""
    return (parsed.where(F.col("reject_reason").isNull())
            .select("page_id", "hall_id", F.col("page_date").alias("date"), F.inline("units")))


#: Why a body row of a storable page gives no unit row, in the order tested.
SKIP_REASONS = ("short_row", "blank_unit_number", "non_slot_machine")


def skipped_unit_rows(parsed: DataFrame) -> DataFrame:
    """Body rows of non-rejected pages that :func:`units_from_pages` skips,
    with the first reason that applies: fewer cells than headers, a blank
    unit number, or a non-slot (pachinko) machine name."""
    good = parsed.where(F.col("reject_reason").isNull()).select(
        "page_id", "hall_id", "page_date", F.size("headers").alias("n_headers"), _places(F.col("headers")).alias("places"),
        F.posexplode("rows").alias("row_idx", "cells"))
    cells = F.col("cells")
    r = good.select("page_id", "hall_id", F.col("page_date").alias("date"),
                    F.col("row_idx").cast("int").alias("row_idx"),
                    F.size(cells).alias("cells"), F.col("n_headers").alias("headers"),
                    _cell(cells, "machine_name").alias("machine_name"), _cell(cells, "unit_number").alias("unit_number"))
    reason = (F.when(F.col("cells") < F.col("headers"), SKIP_REASONS[0])
              .when(is_blank(F.col("unit_number")), SKIP_REASONS[1])
              .when(_is_excluded_machine(F.col("machine_name")), SKIP_REASONS[2]))
    return (r.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "hall_id", "date", "row_idx", "machine_name", "unit_number", "reason"))


def unit_cells(parsed: DataFrame) -> DataFrame:
    """Every cell of every unit-table body row with its cleaned integer value."""
    rows = parsed.select("page_id", F.posexplode("rows").alias("row_idx", "cells"))
    cells = rows.select("page_id", F.col("row_idx").cast("int").alias("row_idx"),
                        F.posexplode("cells").alias("cell_idx", "cell"))
    return cells.select("page_id", "row_idx", F.col("cell_idx").cast("int").alias("cell_idx"),
                        "cell", clean_int(F.col("cell")).alias("value"))


# ------------------------------------------------------------- listing pages

def _until_closed(rest: Column) -> Column:
    """What an opened div holds: the text up to its own closing tag.

    That is the first closing tag unless another div opens before it.  Then the
    text is cut before each div tag, and a running depth over those pieces finds
    the tag that closes the div."""
    first = F.get(F.split(rest, r"(?i)</div\b", 2), F.lit(0))
    segs = F.split(rest, r"(?i)(?=</?div\b)")
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("n"), F.lit(False).alias("done"))

    def step(acc, s):
        closing = s.rlike(r"(?i)^</div\b")
        opening = s.rlike(r"(?i)^<div\b")
        depth = acc["depth"] + F.when(closing, -1).when(opening, 1).otherwise(0)
        done = acc["done"] | (depth < 0)
        return F.struct(F.when(acc["done"], acc["depth"]).otherwise(depth).alias("depth"),
                        F.when(done, acc["n"]).otherwise(acc["n"] + 1).alias("n"),
                        done.alias("done"))

    n = F.aggregate(segs, init, step)["n"]
    return F.when(first.rlike(r"(?i)<div\b"), F.array_join(F.slice(segs, 1, n), "")).otherwise(first)


def _date_table_content(html: Column) -> Column:
    """Inner HTML of the first div.date-table, honouring nested divs."""
    return F.when(html.rlike(DATE_TABLE_OPEN_RE), _until_closed(F.regexp_extract(html, DATE_TABLE_OPEN_RE, 1)))


def _table_rows(container: Column) -> Column:
    """Inner HTML of each div.table-row, honouring nested divs."""
    pieces = F.filter(F.split(container, rf"(?={TABLE_ROW_OPEN_RE})"), lambda x: x.rlike(rf"\A{TABLE_ROW_OPEN_RE}"))
    return F.transform(pieces, lambda x: _until_closed(F.regexp_replace(x, rf"\A{TABLE_ROW_OPEN_RE}", "")))


def parse_listing_rows(pages: DataFrame) -> DataFrame:
    """One row per listing row of every page: (list_page_id, hall_id, page_no,
    pos, text, url).  Pages without rows give no rows."""
    page = ["list_page_id", "hall_id", "page_no"]
    html = F.col("html")
    # what is needed twice is a column of its own first, so that it is computed once a page
    p = (spread_small_input(pages).select(*page, without_comments(html).alias("html"))
         .select(*page, F.coalesce(_date_table_content(html), _found(html, ID_TABLE_RE)).alias("_container"))
         .select(*page, "_container", _table_rows(F.col("_container")).alias("_div_rows")))
    tr_rows = F.regexp_extract_all("_container", F.lit(TR_RE), F.lit(1))
    rows = F.when(F.size("_div_rows") > 0, F.col("_div_rows")).otherwise(tr_rows)
    r = p.select(*page, F.posexplode(F.coalesce(rows, F.array().cast("array<string>"))).alias("pos", "row"))
    row = F.col("row")
    has_a = row.rlike(ANCHOR_RE)
    attrs = F.regexp_extract(row, ANCHOR_RE, 1)
    return r.select(
        "list_page_id", "hall_id", "page_no", F.col("pos").cast("int").alias("pos"),
        F.when(has_a, element_text(F.regexp_extract(row, ANCHOR_RE, 2))).alias("text"),
        F.when(has_a, _href(attrs)).alias("url"))


def date_links(pages: DataFrame) -> DataFrame:
    """Dated links in listing order: rows whose first link text starts with
    YYYY/MM/DD; ``date`` is that text as 'YYYY-MM-DD' (not calendar-checked)."""
    rows = parse_listing_rows(pages)
    t = F.col("text")
    dated = rows.where(t.rlike(LIST_DATE_RE))
    return dated.select(
        "list_page_id", "hall_id", "page_no", "pos",
        F.concat_ws("-", *[F.regexp_extract(t, LIST_DATE_RE, i) for i in (1, 2, 3)]).alias("date"),
        "url")


def next_page_links(pages: DataFrame) -> DataFrame:
    """href of the first a.next of every listing page, null when absent."""
    html = without_comments(F.col("html"))
    tag_attrs = F.regexp_extract(html, NEXT_ANCHOR_RE, 1)
    has_next = html.rlike(NEXT_ANCHOR_RE)
    return pages.select("list_page_id", "hall_id", "page_no",
                        F.when(has_next, _href(tag_attrs)).alias("next_url"))


#: Fields of one unit inside a stored hall-day row.
UNIT_FIELDS = ("row_idx", "machine_name", "unit_number", "unit_number_tail", "games", "difference",
               "bb_count", "rb_count", "composite_probability", "bb_probability", "rb_probability")


def unit_array() -> Column:
    """The kept unit rows of a page as one ``array<struct>`` value, so that a
    day's units stay in the same row as its summary.

    Columns are located by the first header equal to their name, so a
    permuted header order is read correctly.  Short rows, blank unit
    numbers and pachinko machines are skipped; repeated units stay."""
    def to_unit(cells, i):
        name, number = _cell(cells, "machine_name"), _cell(cells, "unit_number")
        values = {"row_idx": i.cast("int"), **{k: _cell(cells, k) for k in UNIT_HEADERS}, "unit_number_tail": last_digit(number),
                  **{k: clean_int(_cell(cells, k)) for k in ("games", "difference", "bb_count", "rb_count")}}
        kept = (F.size(cells) >= F.size("headers")) & ~is_blank(number) & ~_is_excluded_machine(name)
        return F.when(kept, F.struct(*[values[k].alias(k) for k in UNIT_FIELDS]))

    return F.array_compact(F.transform("rows", to_unit))


def has_lost_number() -> Column:
    """Whether a summary or unit number of a storable page is beyond 64 bits
    (and so null), which the stored tables do not allow."""
    h, c = F.col("sum_headers"), F.col("sum_cells")
    summary = [clean_int(_last_value(h, c, SUMMARY_HEADERS[k])) for k in ("total_difference", "avg_difference", "avg_games")]
    lost = F.exists("units", lambda u: u["games"].isNull() | u["difference"].isNull()
                    | u["bb_count"].isNull() | u["rb_count"].isNull())
    for value in (*summary, F.col("win.wins"), F.col("win.units")):
        lost = lost | value.isNull()
    return lost


def day_rows(parsed: DataFrame) -> DataFrame:
    """One row per non-rejected page: its summary figures plus ``units``."""
    return summaries_from_pages(parsed, extra=("units",))
