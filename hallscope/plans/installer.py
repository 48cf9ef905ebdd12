"""Installer queries over the document tables of one folder.

Each function takes ``(spark, base_dir)``.  ``install_apply`` runs the whole
installer for every target (filter manifests, name, render, merge under
policy) and writes the new workspace table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.operators import documents as D
from hallscope.operators.sizing import broadcast_if_small
from hallscope.operators.store import new_batch_id
from hallscope.operators.upgrade import upgrade_files
from hallscope.session import work_dir
from hallscope.sources.tables import Tables


def valid_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.valid_language(Tables(spark, base_dir).install_targets)


VALID_LANGUAGE_SQL = f"""
SELECT target_id, lang, coalesce(lang IN ({", ".join(f"'{c}'" for c in D.SUPPORTED_LANGUAGES)}), false) AS ok
FROM install_targets
"""


def path_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.path_quality(Tables(spark, base_dir).install_targets)


def render_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.target_contexts(Tables(spark, base_dir).install_targets).select("target_id", "ctx")


def layered_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.layered_settings(Tables(spark, base_dir).install_targets)


LAYERED_SETTINGS_SQL = """
WITH g AS (SELECT *, CASE WHEN coalesce(yes, false) AND coalesce(arg_overwrite, config_overwrite, 'prompt') = 'prompt'
                          THEN 'force' ELSE coalesce(arg_overwrite, config_overwrite, 'prompt') END AS ov
           FROM install_targets)
SELECT target_id, ov AS overwrite,
       coalesce(policy_commands, CASE ov WHEN 'force' THEN 'overwrite' WHEN 'skip' THEN 'skip' WHEN 'prompt' THEN 'inherit' END),
       coalesce(policy_settings, CASE ov WHEN 'force' THEN 'overwrite' WHEN 'skip' THEN 'skip' WHEN 'prompt' THEN 'inherit' END),
       coalesce(policy_doc, CASE ov WHEN 'force' THEN 'overwrite' WHEN 'skip' THEN 'skip' WHEN 'prompt' THEN 'inherit' END)
FROM g
"""


def render_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every template rendered for every target with a context."""
    t = Tables(spark, base_dir)
    ctx = D.target_contexts(t.install_targets).select("target_id", "ctx")
    cat = t.template_files.select(F.col("file_id").alias("t_file_id"), F.col("content").alias("t_content"))
    rows = D.attach_catalogue(ctx, cat, ["t_file_id", "t_content"])
    return rows.select("target_id", F.col("t_file_id").alias("file_id"),
                       D.render(F.col("t_content"), F.col("ctx")).alias("rendered"))


def render_json(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.render_json(D.target_contexts(t.install_targets), t.template_files)


def manifest_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.manifest_quality(Tables(spark, base_dir).manifest_files)


def _kept(t: Tables) -> DataFrame:
    return D.manifest_filter(D.manifest_artifacts(t.manifest_files), t.install_targets)


def manifest_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept(Tables(spark, base_dir)).select("target_id", "manifest_id", "art_idx", "artifact_id",
                                                 "source_type")


def output_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.output_names(_kept(t), D.target_contexts(t.install_targets))


def plan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    arts = D.manifest_artifacts(t.manifest_files)
    return D.plan_counts(t.manifest_files, D.manifest_filter(arts, t.install_targets), t.install_targets)


def plan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.plan_lines(_kept(t), D.target_contexts(t.install_targets, only_valid=False))


def template_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.template_fallback(D.manifest_artifacts(t.manifest_files), t.template_files)


def scan_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.scan_tree(D.manifest_artifacts(t.manifest_files), t.template_files).select(
        "manifest_id", "art_idx", "file_id", "rel")


def shared_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.shared_rules(Tables(spark, base_dir).template_files)


def _plan(t: Tables) -> tuple[DataFrame, DataFrame]:
    ctx = D.target_contexts(t.install_targets)
    return D.document_plan(ctx, t.template_files), ctx


def document_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _plan(Tables(spark, base_dir))[0]


def categorize_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ctx = D.target_contexts(t.install_targets)
    return D.categorize(t.workspace_files.select("target_id", "rel_path").distinct(), ctx).select(
        "target_id", "rel_path", "category")


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    plan, ctx = _plan(t)
    return D.category_summary(plan, t.workspace_files, ctx)


def _merged(t: Tables) -> tuple[DataFrame, DataFrame]:
    plan, ctx = _plan(t)
    return D.policy_merge(plan, t.workspace_files.dropDuplicates(["target_id", "rel_path"]), ctx), ctx


def policy_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged workspace of every target with a context, written as a
    table in a folder of this run, named by time (paths skipped while absent
    are not part of it)."""
    merged, _ = _merged(Tables(spark, base_dir))
    files = merged.where(F.col("content").isNotNull()).select("target_id", "rel_path", "action", "content")
    path = f"{(out_dir or work_dir(spark, 'workspace')).rstrip('/')}/{new_batch_id()}/workspace_files.parquet"
    files.write.parquet(path)
    return spark.read.parquet(path)


def policy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    merged, ctx = _merged(Tables(spark, base_dir))
    return D.policy_counts(merged, ctx)


def _manifest_files(t: Tables) -> tuple[DataFrame, DataFrame]:
    ctx, artifacts = D.target_contexts(t.install_targets), D.manifest_artifacts(t.manifest_files)
    return D.planned_files(D.manifest_filter(artifacts, ctx), ctx, D.artifact_files(artifacts, t.template_files)), ctx


def install_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file the manifests would write into each target, and which of them
    cannot be installed.  Changes no workspace."""
    return _manifest_files(Tables(spark, base_dir))[0].drop("content")


def install_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole installer run for every target with a context: filter the
    manifests for its agent and OS, name and render the documents, merge
    them into its existing files under the overwrite policies and write the
    new workspace table in a folder of this run, named by time.  Files that the
    dry run reports with a problem are left out.  Returns the written rows
    (target_id, rel_path, action, content)."""
    t = Tables(spark, base_dir)
    planned, ctx = _manifest_files(t)
    merged = D.policy_merge(D.manifest_documents(planned), t.workspace_files, ctx)
    files = merged.where(F.col("content").isNotNull()).select("target_id", "rel_path", "action", "content")
    path = f"{(out_dir or work_dir(spark, 'install')).rstrip('/')}/{new_batch_id()}/workspace_files.parquet"
    files.write.parquet(path)
    return spark.read.parquet(path)


def guarded_install(spark: SparkSession, base_dir: str | Tables, out_dir: str | None = None) -> DataFrame:
    """:func:`install_apply` that writes nothing outside a workspace and first
    keeps a copy of every file it replaces.

    In a folder of this run, named by time, it writes the tables ``copies``,
    then ``workspace_files`` and ``refused``.  Returns each planned file with its
    outcome (refused, write, skip or append) and the copy kept of it."""
    t = base_dir if isinstance(base_dir, Tables) else Tables(spark, base_dir)
    planned, ctx = _manifest_files(t)
    inside, refused = D.guard_paths(planned)
    merged = D.policy_merge(D.manifest_documents(inside), t.workspace_files, ctx).checkpoint()
    run = f"{(out_dir or work_dir(spark, 'guarded')).rstrip('/')}/{new_batch_id()}"
    key = ["target_id", "rel_path"]
    (t.workspace_files.join(merged.where("action = 'write' AND existed").select(*key), key, "left_semi")
     .dropDuplicates(key).select(*key, F.col("content").alias("backup")).write.parquet(f"{run}/copies.parquet"))
    merged.where(F.col("content").isNotNull()).select(*key, "action", "content").write.parquet(f"{run}/workspace_files.parquet")
    refused.write.parquet(f"{run}/refused.parquet")
    read = spark.read.parquet
    return (merged.where("action != 'keep'").join(read(f"{run}/copies.parquet"), key, "left")
            .select(*key, F.col("action").alias("outcome"), "backup")
            .unionByName(read(f"{run}/refused.parquet").select(*key, F.lit("refused").alias("outcome"), F.lit(None).cast("string").alias("backup"))))


def template_upgrade(spark: SparkSession, files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Upgrade installed ``files`` (target_id, rel_path, and the versions base,
    own and new) and keep the users' edits.

    In a folder of this run, named by time, it writes the upgraded files and the
    table ``conflicts`` with both versions of the lines in question."""
    run = f"{(out_dir or work_dir(spark, 'upgrade')).rstrip('/')}/{new_batch_id()}"
    upgrade_files(files).select("target_id", "rel_path", "result.*").write.parquet(f"{run}/files.parquet")
    done = spark.read.parquet(f"{run}/files.parquet")
    done.select("target_id", "rel_path", F.inline("conflicts")).write.parquet(f"{run}/conflicts.parquet")
    return done.withColumn("conflicts", F.size("conflicts").cast("bigint"))


def install_skills(spark: SparkSession, base_dir: str, skills: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Install each agent's ``skills`` with the shared rules they declare, merged
    into every target's workspace under its policies.

    In a folder of this run, named by time, it writes the merged workspace and
    the table ``refused``: targets that get nothing, as a skill of their agent
    declares rules that are not valid or not found, with those rules."""
    t = Tables(spark, base_dir)
    ctx = D.target_contexts(t.install_targets)
    files, refused = D.skill_files(skills, t.template_files)
    merged = D.policy_merge(D.skill_plan(ctx, files), t.workspace_files, ctx)
    run = f"{(out_dir or work_dir(spark, 'skills')).rstrip('/')}/{new_batch_id()}"
    (merged.where(F.col("content").isNotNull()).select("target_id", "rel_path", "action", "content")
     .write.parquet(f"{run}/workspace_files.parquet"))
    ctx.select("target_id", "agent").join(broadcast_if_small(refused), "agent").write.parquet(f"{run}/refused.parquet")
    return spark.read.parquet(f"{run}/workspace_files.parquet")
