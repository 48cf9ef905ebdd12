"""A slow, obviously-correct page reader for tests.

It builds a small element tree with the standard library's ``html.parser``
and answers the same questions as the Spark extraction by walking that
tree, so the two implementations share no code and no regular expressions
for the markup itself.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

VOID = {"br", "img", "hr", "meta", "link", "input", "col", "area", "base", "wbr", "source"}
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\xa0"),
            ("&amp;", "&")]


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find_all(self, tags, cls=None, id_=None):
        tags = {tags} if isinstance(tags, str) else set(tags)
        return [n for n in self.iter() if n.tag in tags
                and (cls is None or cls in n.classes())
                and (id_ is None or n.attrs.get("id") == id_)]

    def find(self, tags, cls=None, id_=None):
        found = self.find_all(tags, cls, id_)
        return found[0] if found else None

    def raw_text(self):
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.raw_text())
        return "".join(out)

    def text(self):
        s = self.raw_text()
        for e, ch in ENTITIES:
            s = s.replace(e, ch)
        return s.strip()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        n = Node(tag, attrs, self.cur)
        self.cur.children.append(n)
        if tag not in VOID:
            self.cur = n

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)

    def handle_entityref(self, name):
        self.cur.children.append(f"&{name};")

    def handle_charref(self, name):
        self.cur.children.append(f"&#{name};")


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def _digits(s: str) -> str:
    return "".join(str(int(c)) if c.isdecimal() else c for c in s)


def clean_int(s):
    if s is None or s == "":
        return 0
    s = s.replace("–", "-").replace("−", "-").replace("+", "")
    s = "".join(c for c in s if c.isdecimal() or c == "-")
    if not re.fullmatch(r"-?\d+", s):
        return 0
    v = int(_digits(s))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def page_date(title):
    if title is None:
        return None
    m = re.search(r"(\d{4})[/-](\d{2})[/-](\d{2})", _digits(title), re.ASCII)
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def win_rate(cell):
    c = _digits(cell)
    m = re.search(r"([\d.]+)%\((\d+)/(\d+)\)", c, re.ASCII)
    if m:
        p, w, u = m[1], int(m[2]), int(m[3])
    else:
        m = re.search(r"([\d.]+)%", c, re.ASCII)
        if not m:
            return 0.0, 0, 0, True
        p, w, u = m[1], 0, 0
    try:
        return float(p) / 100.0, w, u, True
    except ValueError:
        return None, None, None, False


def detail(html: str) -> dict:
    root = parse(html)
    h1 = root.find("h1", cls="entry-title")
    title = h1.text() if h1 else None
    out = {"title": title, "page_date": page_date(title)}
    summ = root.find("table", cls="total_get_medals_table")
    out["has_summary"] = summ is not None
    smap = {}
    if summ is not None:
        ths = [t.text() for t in summ.find_all("th")]
        tds = [t.text() for t in summ.find_all("td")]
        smap = dict(zip(ths, tds))
    out["summary"] = smap
    out["win_cell"] = smap.get("勝率", "")
    out["win"] = win_rate(out["win_cell"])
    table = root.find("table", id_="all_data_table")
    thead = table.find("thead") if table else None
    tbody = table.find("tbody") if table else None
    headers = [t.text() for t in thead.find_all("th")] if thead else []
    rows = [[c.text() for c in tr.find_all(["td", "th"])] for tr in tbody.find_all("tr")] if tbody else []
    out.update(has_detail=table is not None, has_thead=thead is not None,
               has_tbody=tbody is not None, headers=headers, rows=rows)
    out["reason"] = _reason(out)
    return out


REQUIRED = ["機種名", "台番号", "G数", "差枚", "BB", "RB"]


def _reason(p):
    if p["page_date"] is None:
        return "no_title_date"
    if not p["has_summary"]:
        return "no_summary_table"
    if not p["has_detail"]:
        return "no_detail_table"
    if not p["has_thead"]:
        return "no_thead"
    if not p["has_tbody"]:
        return "no_tbody"
    if any(h not in p["headers"] for h in REQUIRED):
        return "missing_header"
    if not p["win"][3]:
        return "bad_win_rate"
    hi = {h: p["headers"].index(h) for h in REQUIRED}
    for cells in p["rows"]:
        if len(cells) >= len(p["headers"]) and not cells[hi["機種名"]]:
            return "empty_machine_name"
    return None


def units(p) -> list[dict]:
    h = p["headers"]
    idx = {name: (h.index(name) if name in h else None)
           for name in REQUIRED + ["合成確率", "BB確率", "RB確率"]}
    out = []
    for i, cells in enumerate(p["rows"]):
        if len(cells) < len(h):
            continue
        name, num = cells[idx["機種名"]], cells[idx["台番号"]]
        if not num:
            continue
        if "パチンコ" in name or name[:1] in ("P", "e"):
            continue
        last = _digits(num[-1])
        opt = {k: (cells[idx[k]] if idx[k] is not None else None) for k in ("合成確率", "BB確率", "RB確率")}
        out.append(dict(row_idx=i, machine_name=name, unit_number=num,
                        unit_number_tail=int(last) if last.isdigit() and last.isascii() else 0,
                        games=clean_int(cells[idx["G数"]]), difference=clean_int(cells[idx["差枚"]]),
                        bb_count=clean_int(cells[idx["BB"]]), rb_count=clean_int(cells[idx["RB"]]),
                        composite_probability=opt["合成確率"], bb_probability=opt["BB確率"],
                        rb_probability=opt["RB確率"]))
    return out


def skipped(p) -> list[tuple]:
    """(row_idx, machine_name, unit_number, reason) of body rows giving no unit."""
    h = p["headers"]
    mi, ui = h.index("機種名"), h.index("台番号")
    out = []
    for i, cells in enumerate(p["rows"]):
        name = cells[mi] if mi < len(cells) else None
        num = cells[ui] if ui < len(cells) else None
        if len(cells) < len(h):
            out.append((i, name, num, "short_row"))
        elif not num:
            out.append((i, name, num, "blank_unit_number"))
        elif "パチンコ" in name or name[:1] in ("P", "e"):
            out.append((i, name, num, "non_slot_machine"))
    return out


def listing(html: str) -> tuple[list[tuple], str | None]:
    """([(pos, date_text, href)], next_href)."""
    root = parse(html)
    container = root.find("div", cls="date-table") or root.find("table", id_="table")
    links = []
    if container is not None:
        rows = container.find_all("div", cls="table-row") or container.find_all("tr")
        for pos, row in enumerate(rows):
            a = row.find("a")
            if a is None:
                continue
            m = re.match(r"([0-9]{4})/([0-9]{2})/([0-9]{2})", a.text())
            if m:
                links.append((pos, f"{m[1]}-{m[2]}-{m[3]}", a.attrs.get("href")))
    nxt = root.find("a", cls="next")
    return links, (nxt.attrs.get("href") if nxt is not None else None)
