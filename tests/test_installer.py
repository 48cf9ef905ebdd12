"""Installer queries against plain Python versions of the installer rules."""

from __future__ import annotations

import json
import os
import re
import tempfile

import duckdb
import pytest
from hallscope.plans import installer as I
from tests.conftest import data_root, duck, rows_equal


def _rows(base, table):
    rel = duckdb.sql(f"SELECT * FROM '{base}/{table}.parquet'")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _kiro(p):
    p = ".kiro" if p is None else p
    if p.startswith("/") or re.match(r"[A-Za-z]:", p):
        return None, "absolute"
    if not re.fullmatch(r"[A-Za-z0-9._/-]+", p):
        return None, "bad_chars"
    if ".." in re.split(r"/+", p):
        return None, "parent"
    return re.sub(r"/{2,}", "/", p.rstrip("/")), None


def _render(text, ctx):
    return re.sub(r"\{\{([A-Z0-9_]+)\}\}", lambda m: ctx.get(m[1]) if ctx.get(m[1]) is not None else m[0], text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    base = os.path.join(data_root(), request.param)
    return (base, _rows(base, "install_targets"), _rows(base, "template_files"),
            _rows(base, "manifest_files"), _rows(base, "workspace_files"))


def _manifests(manifests):
    out = {}
    for m in manifests:
        try:
            doc = json.loads(m["body"])
        except ValueError:
            out[m["manifest_id"]] = ("not_json", None)
            continue
        if not isinstance(doc, dict):
            out[m["manifest_id"]] = ("not_object", None)
        elif not isinstance(doc.get("version"), (int, float)) or isinstance(doc.get("version"), bool):
            out[m["manifest_id"]] = ("bad_version", None)
        elif not isinstance(doc.get("artifacts"), list):
            out[m["manifest_id"]] = ("bad_artifacts", None)
        else:
            out[m["manifest_id"]] = (None, doc)
    return out


def _kept(targets, manifests):
    parsed = _manifests(manifests)
    names = {m["manifest_id"]: m["file_name"] for m in manifests}
    rows = []
    for mid, (reason, doc) in parsed.items():
        if reason:
            continue
        stem = re.sub(r"-skills$", "", names[mid].split("/")[-1].removesuffix(".json"))
        for t in targets:
            if t["agent"] != stem:
                continue
            for i, art in enumerate(doc["artifacts"]):
                when = art.get("when") or {}
                ok = True
                for k, v in (("agent", t["agent"]), ("os", t["os"])):
                    cond = when.get(k)
                    # An empty list is truthy in the installer's language, so it drops.
                    if cond is not None and cond != "":
                        ok = ok and (v in cond if isinstance(cond, list) else cond == v)
                if ok:
                    rows.append((t, mid, i, art))
    return parsed, rows


def _category(path, ctx):
    if path.startswith(ctx["AGENT_COMMANDS_DIR"] + "/"):
        return "commands"
    if path.startswith(ctx["KIRO_DIR"] + "/settings/"):
        return "settings"
    return "doc" if path == ctx["AGENT_DOC"] else "other"


def test_shared_rules(spark, world):
    base, _, templates, _, _ = world
    rules = {f["rel_path"][len("templates/shared/settings/rules/"):] for f in templates
             if f["rel_path"].startswith("templates/shared/settings/rules/")}
    want = []
    for f in templates:
        m = re.match(r"---\r?\n([\s\S]*?)\r?\n---", f["content"])
        if not m:
            continue
        lines = m[1].split("\n")
        value, inside = None, False
        for line in lines:
            line = line.rstrip("\r")
            if re.fullmatch(r"metadata:[ \t]*", line):
                inside = True
                continue
            if inside:
                if line and not line[0] in " \t":
                    break
                mm = re.fullmatch(r"[ \t]+shared-rules:[ \t]*\"?([^\"]*)\"?[ \t]*", line)
                if mm:
                    value = mm[1]
                    break
        if value is None:
            continue
        names = [n.strip() for n in value.split(",") if n.strip()]
        seen = set()
        for i, n in enumerate(names):
            if n in seen:
                continue
            seen.add(n)
            want.append((f["file_id"], i, n, bool(re.fullmatch(r"[A-Za-z0-9._-]+\.md", n)), n in rules))
    rows_equal(I.shared_rules(spark, base).collect(), want)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_install_dry_run_and_apply(spark, sub):
    base = os.path.join(data_root(), sub)
    texts = {(r.target_id, r.file_id): r.rendered for r in I.render_docs(spark, base).collect()}
    contexts = {r.target_id: r.ctx for r in I.render_contexts(spark, base).collect()}
    files = dict(duck(base, "SELECT rel_path, file_id FROM template_files"))
    paths = {i: p for p, i in files.items()}
    single = {(r.manifest_id, r.art_idx): r for r in I.template_fallback(spark, base).collect()}
    names = {(r.target_id, r.manifest_id, r.art_idx): r for r in I.output_names(spark, base).collect()}
    tree = {}
    for r in I.scan_tree(spark, base).collect():
        tree.setdefault((r.manifest_id, r.art_idx), []).append(r)
    bodies = dict(duck(base, "SELECT manifest_id, body FROM manifest_files"))
    want, documents = [], {}

    def add(t, m, i, source, path, mode, file_id):
        path, problem = path.removeprefix("./"), None if file_id else "missing_source"
        if file_id and mode == "template-json":
            try:
                json.loads(texts[t, file_id])
            except ValueError:
                problem = "invalid_json"
        want.append((t, m, i, source, path, mode, problem))
        if not problem:
            text = contents[file_id] if mode == "static" else texts[t, file_id]
            documents.setdefault((t, path), []).append((m, i, source, text))

    contents = dict(duck(base, "SELECT file_id, content FROM template_files"))
    for r in I.manifest_filter(spark, base).collect():
        t, key = r.target_id, (r.manifest_id, r.art_idx)
        if t not in contexts:
            continue
        if r.source_type == "templateFile":
            n = names[t, *key]
            add(t, *key, single[key].source, f"{n.to_dir}/{n.out_file}", "template-json" if n.is_json else "template-text",
                files.get(single[key].resolved))
            continue
        source = json.loads(bodies[r.manifest_id])["artifacts"][r.art_idx]["source"]
        to_dir = re.sub(r"\{\{([A-Z0-9_]+)\}\}", lambda m: contexts[t].get(m[1]) or m[0], source["toDir"])
        static = r.source_type == "staticDir"
        for f in tree.get(key, []):
            path = paths[f.file_id]
            rel = f.rel if static else re.sub(r"\.tpl\.(md|json|toml)$", r".\1", f.rel)
            add(t, *key, path, f"{to_dir}/{rel}",
                "static" if static else "template-json" if path.endswith(".tpl.json") else "template-text", f.file_id)
        if key not in tree:
            add(t, *key, source.get("fromDir") or source["from"], to_dir, "static" if static else "template-text", None)
    rows_equal(I.install_dry_run(spark, base).collect(), want)
    assert {"missing_source", "invalid_json", None} <= {w[-1] for w in want}
    existing = {(t, p): c for t, p, c in duck(base, "SELECT target_id, rel_path, content FROM workspace_files")}
    written = {(r.target_id, r.rel_path): r for r in I.install_apply(spark, base, tempfile.mkdtemp(dir="/tmp")).collect()}
    assert {k for k in existing if k[0] in contexts} <= set(written) <= set(existing) | set(documents)
    for key, r in written.items():
        if r.action == "write":
            assert r.content == min(documents[key])[3]
        elif r.action in ("keep", "skip"):
            assert r.content == existing[key]
