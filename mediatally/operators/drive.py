"""Parse stored file-drive API responses into tables of drives, items, paths and resolved links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.functions.files import stamped_name
from mediatally.functions.links import query_parameter, share_token
from mediatally.operators.aggregate import latest_by
from mediatally.operators.joins import join_many_to_many, splittable
from mediatally.operators.rows import split_rows, stack
from mediatally.operators.trees import ROOTED, resolve_hierarchy, find_shortest_paths
from mediatally.schema import select_fields
from mediatally.session import materialize, materialize_all

_IDENTITY_SCHEMA = (
    "struct<user: struct<id: string, displayName: string, email: string>>"
)
_ITEM_LOCATION_FIELDS = """id: string, webUrl: string, size: bigint, folder: struct<childCount: bigint>,
    parentReference: struct<driveId: string, id: string>"""

# The drive and item fields used by the jobs. Any other keys in a record are ignored.
RECORD_SCHEMA = f"""struct<
    {_ITEM_LOCATION_FIELDS}, name: string, `@content.downloadUrl`: string, createdDateTime: string, lastModifiedDateTime: string,
    createdBy: {_IDENTITY_SCHEMA}, lastModifiedBy: {_IDENTITY_SCHEMA}, remoteItem: struct<{_ITEM_LOCATION_FIELDS}>,
    driveType: string, owner: {_IDENTITY_SCHEMA}, quota: struct<total: bigint, used: bigint, remaining: bigint, state: string>
>"""

_RECENCY_COLUMNS = ("fetched_at", "response_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload once into ``records``: the elements of its ``value`` array, or else the payload itself.

    Error responses and payloads that are not JSON objects get a ``reason`` and retain their raw ``payload``; for all
    other rows it is set to null. Duplicate JSON keys resolve to the last value. As a side effect, this enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after a complete value. To detect it, wrap the payload in an array that ends
    # in a sentinel: the payload's own hash, which it cannot contain. The sentinel is parsed as the second element only
    # if the payload is exactly one JSON value.
    sentinel_sql = "string(xxhash64(payload))"
    wrapped_sql = f"try_cast(try_parse_json(concat('[', payload, ',', {sentinel_sql}, ']')) AS array<variant>)"
    records_sql = (
        "coalesce(try_variant_get(_json, '$.value', 'array<variant>'), array(_json))"
    )
    reason_sql = r"""CASE WHEN _json IS NULL THEN 'not JSON' WHEN payload NOT RLIKE r'^\s*\{' THEN 'not a JSON object'
        WHEN array_max(records.id) IS NULL AND try_variant_get(_json, '$.error') IS NOT NULL THEN 'error answer' END"""
    return (
        responses.withColumn("_values", F.expr(wrapped_sql))
        .withColumn(
            "_json",
            F.expr(
                f"IF(size(_values) = 2 AND string(get(_values, 1)) = {sentinel_sql}, _values[0], NULL)"
            ),
        )
        .withColumn(
            "records", F.expr(f"try_cast({records_sql} AS array<{RECORD_SCHEMA}>)")
        )
        .withColumn("reason", F.expr(reason_sql))
        .withColumn("payload", F.expr("IF(reason IS NULL, NULL, payload)"))
        .drop("_values", "_json")
    )


def filter_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that are errors or are not JSON objects."""
    return parsed.filter("reason IS NOT NULL").drop("records")


def list_drives(parsed: DataFrame) -> DataFrame:
    """Return the latest record for each drive, with its owner and quota."""
    drives = _explode_records(parsed.filter("endpoint = 'drives'")).selectExpr(
        "id AS drive_id",
        "driveType AS drive_type",
        "owner.user.id AS owner_id",
        "owner.user.displayName AS owner_name",
        *(
            f"quota.{name} AS quota_{name}"
            for name in ("total", "used", "remaining", "state")
        ),
        *_RECENCY_COLUMNS,
    )
    return _latest(drives, "drive_id")


def list_items(parsed: DataFrame) -> DataFrame:
    """Return the latest record for each file and folder. Shortcuts take their target's ID, drive, URL and sizes."""
    records = _explode_records(parsed.filter("endpoint != 'drives'"))
    location_fields = {
        "item_id": "id",
        "drive_id": "parentReference.driveId",
        "web_url": "webUrl",
        "size": "size",
        "child_count": "folder.childCount",
    }
    items = records.withColumn(
        "is_shortcut", F.expr("remoteItem.id IS NOT NULL")
    ).selectExpr(
        "id AS listed_id",
        "parentReference.driveId AS listed_drive_id",
        "parentReference.id AS parent_id",
        "name AS item_name",
        "IF(`@content.downloadUrl` IS NULL, 'folder', 'file') AS kind",
        "is_shortcut",
        *(
            f"IF(is_shortcut, remoteItem.{field}, {field}) AS {name}"
            for name, field in location_fields.items()
        ),
        "`@content.downloadUrl` AS download_url",
        "lastModifiedDateTime AS last_modified",
        "createdBy.user.displayName AS created_by",
        "lastModifiedBy.user.displayName AS modified_by",
        *_RECENCY_COLUMNS,
    )
    return _latest(items, "listed_id")


def select_item_fields(parsed: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Select ``file_id`` and ``fields`` (default: all) from each item's latest record, without resolving shortcuts."""
    user_paths = {"created_by": "createdBy.user", "modified_by": "lastModifiedBy.user"}
    user_fields = {"": "displayName", "_id": "id", "_email": "email"}
    flattened = _explode_records(parsed.filter("endpoint != 'drives'")).selectExpr(
        "id AS file_id",
        "name AS file_name",
        "createdDateTime AS created",
        "lastModifiedDateTime AS last_modified",
        *(
            f"{user}.{key} AS {role}{suffix}"
            for role, user in user_paths.items()
            for suffix, key in user_fields.items()
        ),
        "size",
        "folder.childCount AS child_count",
        "webUrl AS web_url",
        "`@content.downloadUrl` AS download_url",
        "parentReference.driveId AS drive_id",
        "parentReference.id AS parent_id",
        *_RECENCY_COLUMNS,
    )
    return _latest(
        select_fields(
            flattened, ["file_id", *_RECENCY_COLUMNS], fields, "a drive item"
        ),
        "file_id",
    )


def list_shares(parsed: DataFrame) -> DataFrame:
    """Return the latest record for each ``share_token``."""
    shares = _explode_records(
        parsed.filter("endpoint = 'share' AND share_token IS NOT NULL")
    ).selectExpr(
        "share_token",
        "id AS item_id",
        "name AS file_name",
        "`@content.downloadUrl` AS download_url",
        "lastModifiedDateTime AS last_modified",
        "lastModifiedBy.user.email AS modified_by_email",
        *_RECENCY_COLUMNS,
    )
    return _latest(shares, "share_token")


def build_file_inventory(items: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """List every file under a drive's root with its folder path, excluding shortcuts. Only folders are traversed.

    If ``roots``, a DataFrame of distinct ``item_id`` values, is given, traversal starts from those folders instead.
    A file under several roots is listed once per root.
    """
    files, folders = split_rows(
        items.filter("NOT is_shortcut"), F.col("kind") == "file"
    )
    file_paths = (
        files.join(_build_folder_paths(folders), "parent_id")
        if roots is None
        else _traverse_folders(folders, files, roots, roots)
    )
    return file_paths.selectExpr(
        "item_id",
        "drive_id",
        "root_id",
        "array_join(path, '/') AS folder_path",
        "size(path) AS depth",
        "item_name AS file_name",
        "size",
        "last_modified",
        "download_url",
    )


def list_descendant_files(links: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each row whose ``item_id`` is a folder into one row per reachable ``file_id``, dropping all other rows.

    The traversal follows shortcuts and handles cycles. ``depth``, ``folder_path`` and ``file_name`` come from one of
    the shortest paths. Folders referenced by many links are spread across tasks to avoid skew.
    """
    entries = materialize(
        items.select(
            "listed_id", "parent_id", "item_id", "item_name", "kind", "is_shortcut"
        )
    )
    files, folders = split_rows(entries, F.col("kind") == "file")
    targets = folders.selectExpr("listed_id AS item_id", "item_id AS root_id")
    folder_links = materialize(links.join(targets, "item_id").drop("item_id"))
    roots = folder_links.selectExpr("root_id AS item_id").distinct()
    reachable = _traverse_folders(
        folders,
        files,
        roots,
        roots.union(folders.filter("is_shortcut").select("item_id")).distinct(),
    )

    path_sql = "struct(size(path) AS depth, array_join(path, '/') AS folder_path, item_name AS file_name)"
    shortest_paths = reachable.groupBy(
        "root_id", F.col("item_id").alias("file_id")
    ).agg(F.expr(f"min({path_sql}) AS _way"))
    shortest_paths = materialize(shortest_paths.select("root_id", "file_id", "_way.*"))
    return join_many_to_many(folder_links, shortest_paths, ["root_id"]).drop("root_id")


def list_shared_folder_files(items: DataFrame, shares: DataFrame) -> DataFrame:
    """Apply ``list_descendant_files`` to each ``share_token`` that points to a folder."""
    return list_descendant_files(shares.select("share_token", "item_id"), items)


def expand_links_to_files(links: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each row's ``item_id`` into one row per ``file_id``: the file itself, or a folder's descendant files."""
    files = splittable(
        items.filter("kind = 'file'").selectExpr(
            "listed_id AS item_id", "item_id AS file_id"
        )
    )
    file_links = links.join(files, "item_id").drop("item_id")
    return file_links.union(
        list_descendant_files(links, items).select(*file_links.columns)
    )


def resolve_links(
    links: DataFrame, items: DataFrame, shares: DataFrame, direct_prefix: str
) -> DataFrame:
    """Add details of the item that each ``source_url`` points to. The item columns are null for unresolved links.

    Links starting with ``direct_prefix`` carry the item and drive IDs in their ``id`` and ``cid`` query parameters.
    All others are treated as shared links and looked up by share token.
    """
    direct, shared = split_rows(
        links.filter("source_url IS NOT NULL"),
        F.col("source_url").startswith(direct_prefix),
    )
    direct = direct.withColumns(
        {
            "link_kind": F.lit("direct"),
            "_item": query_parameter("source_url", "id"),
            "_drive": query_parameter("source_url", "cid"),
        }
    )
    shared = shared.withColumns(
        {"link_kind": F.lit("shared"), "share_token": share_token("source_url")}
    )
    shared_items = splittable(shares.selectExpr("share_token", "item_id AS _item"))
    parsed_links = stack([direct, shared.join(shared_items, "share_token", "left")])
    item_lookup = items.selectExpr(
        "listed_id AS item_id",
        "listed_drive_id AS drive_id",
        "item_name",
        "kind = 'file' AS is_file",
    )
    join_condition = F.expr(
        "_item = item_id AND (link_kind = 'shared' OR _drive = drive_id)"
    )
    resolved = parsed_links.join(splittable(item_lookup), join_condition, "left")
    return resolved.select(
        *links.columns, "link_kind", "share_token", *item_lookup.columns
    )


def resolve_shared_links(
    links: DataFrame,
    shares: DataFrame,
    file_name: str | None = None,
    add_timestamp: bool = True,
) -> DataFrame:
    """Join each distinct ``source_url`` to its shared item. ``download_url`` is null unless it resolves to a file.

    ``stamped_name`` is the output file name: ``file_name`` if given, otherwise the original name. It includes the
    modification time unless ``add_timestamp`` is false.
    """
    urls = links.select("source_url").filter("source_url IS NOT NULL").distinct()
    joined = urls.withColumn("share_token", share_token("source_url")).join(
        shares, "share_token", "left"
    )
    base_name = F.col("file_name") if file_name is None else F.lit(file_name)
    output_name = (
        stamped_name(base_name, "last_modified") if add_timestamp else base_name
    )
    return joined.drop("share_token").withColumn("stamped_name", output_name)


def _explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record with an ID. A plain ``explode`` would add a filter that reparses every payload."""
    exploded = parsed.selectExpr(
        "share_token", *_RECENCY_COLUMNS, "explode_outer(records) AS _record"
    )
    return exploded.filter("_record.id IS NOT NULL").select(
        "share_token", *_RECENCY_COLUMNS, "_record.*"
    )


def _latest(records: DataFrame, key: str) -> DataFrame:
    return latest_by(records, [key], _RECENCY_COLUMNS).drop(*_RECENCY_COLUMNS)


def _traverse_folders(
    folders: DataFrame, files: DataFrame, roots: DataFrame, entry_points: DataFrame
) -> DataFrame:
    """Return the files under each root, with its ``root_id`` and the ``path`` of folder names relative to it.

    The trees are first split at ``entry_points``, which must include the roots. Each folder's path is resolved from
    its nearest entry point, so the shortest-path search only runs on the much smaller graph of entry points.
    """
    folder_paths = _build_folder_paths(
        _reroot_trees(folders, entry_points)
    ).withColumnRenamed("root_id", "node")
    entry_folders = folders.join(splittable(entry_points), "item_id", "semi").join(
        folder_paths, "parent_id"
    )
    edge_path_sql = "array_append(path, coalesce(item_name, '')) AS path"
    edges = entry_folders.selectExpr(
        "node AS source", "item_id AS target", edge_path_sql
    )
    edges, file_paths = materialize_all(edges, files.join(folder_paths, "parent_id"))
    shortest_paths = find_shortest_paths(
        roots.selectExpr("item_id AS start"), edges
    ).toDF("root_id", "node", "_route")
    return join_many_to_many(
        materialize(shortest_paths), file_paths, ["node"]
    ).withColumn("path", F.concat("_route", "path"))


def _reroot_trees(folders: DataFrame, roots: DataFrame) -> DataFrame:
    """Re-root the folder trees so that the IDs in ``roots`` are the only roots."""
    non_roots = folders.filter("parent_id IS NOT NULL").join(
        splittable(roots), "item_id", "anti"
    )
    return stack([non_roots, roots.selectExpr("item_id AS listed_id")])


def _build_folder_paths(folders: DataFrame) -> DataFrame:
    """Return each rooted folder's ``root_id`` and ``path``, with its ID as ``parent_id`` for joining to children."""
    hierarchy = resolve_hierarchy(
        folders.select("listed_id", "parent_id", "item_name"),
        "listed_id",
        "parent_id",
        "item_name",
    )
    return hierarchy.filter(F.col("status") == ROOTED).selectExpr(
        "listed_id AS parent_id", "root_id", "path"
    )
