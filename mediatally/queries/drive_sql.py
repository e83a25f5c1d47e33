"""DuckDB reference SQL for the drive queries."""

_DOWNLOAD_URL = """(record ->> '$."@content.downloadUrl"')"""
_TOKEN = "'u!' || translate(to_base64(encode(source_url)), '+/=', '-_')"

RECORDS = """
WITH answers AS (SELECT *, TRY_CAST(payload AS JSON) AS answer FROM drive_responses)
FROM (SELECT * EXCLUDE (payload, answer),
        unnest(IF(json_type(answer, '$.value') = 'ARRAY', json_extract(answer, '$.value[*]'), [answer])) AS record
    FROM answers WHERE json_type(answer) = 'OBJECT')
WHERE (record ->> '$.id') IS NOT NULL"""


def _latest(condition: str, key: str) -> str:
    return f"""FROM ({RECORDS}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _url_parameter(name: str) -> str:
    query_string = "regexp_extract(split_part(source_url, '#', 1), '(?s)[?](.*)', 1)"
    return f"url_decode(replace(regexp_extract({query_string}, '(^|&){name}=([^&]*)', 2), '+', '%2B'))"


_ITEM_RECORDS = _latest("endpoint <> 'drives'", "record ->> '$.id'")
_SHARE_RECORDS = _latest(
    "endpoint = 'share' AND share_token IS NOT NULL", "share_token"
)

DRIVES = f"""
SELECT record ->> '$.id' AS drive_id, record ->> '$.driveType' AS drive_type, record ->> '$.owner.user.id' AS owner_id,
    record ->> '$.owner.user.displayName' AS owner_name, (record ->> '$.quota.total')::BIGINT AS quota_total,
    (record ->> '$.quota.used')::BIGINT AS quota_used, (record ->> '$.quota.remaining')::BIGINT AS quota_remaining,
    record ->> '$.quota.state' AS quota_state
{_latest("endpoint = 'drives'", "record ->> '$.id'")}"""

ITEMS = f"""
SELECT record ->> '$.id' AS listed_id, record ->> '$.parentReference.id' AS parent_id, record ->> '$.name' AS item_name,
    IF({_DOWNLOAD_URL} IS NULL, 'folder', 'file') AS kind, is_shortcut, place ->> '$.id' AS item_id,
    place ->> '$.parentReference.driveId' AS drive_id, place ->> '$.webUrl' AS web_url,
    (place ->> '$.size')::BIGINT AS size, (place ->> '$.folder.childCount')::BIGINT AS child_count,
    {_DOWNLOAD_URL} AS download_url, record ->> '$.lastModifiedDateTime' AS last_modified,
    record ->> '$.createdBy.user.displayName' AS created_by,
    record ->> '$.lastModifiedBy.user.displayName' AS modified_by
FROM (SELECT record, (record ->> '$.remoteItem.id') IS NOT NULL AS is_shortcut,
    IF(is_shortcut, json_extract(record, '$.remoteItem'), record) AS place {_ITEM_RECORDS})"""


def _descendant_files_sql(root_folders_sql: str) -> str:
    return f"""
    WITH RECURSIVE items AS MATERIALIZED (FROM ({ITEMS}) WHERE NOT is_shortcut), tops AS MATERIALIZED ({root_folders_sql}),
    walk AS (
        SELECT item_id AS folder, item_id AS root_id, []::VARCHAR[] AS path FROM tops
        UNION ALL
        SELECT item_id, root_id, list_append(path, coalesce(item_name, '')) FROM walk JOIN items ON parent_id = folder
        WHERE kind = 'folder' AND item_id <> root_id)
    SELECT item_id, drive_id, root_id, coalesce(array_to_string(path, '/'), '') AS folder_path, len(path)::INT AS depth,
        item_name AS file_name, size, last_modified, download_url
    FROM walk JOIN items ON parent_id = folder WHERE kind = 'file'"""


FILE_INVENTORY = _descendant_files_sql(
    "SELECT item_id FROM items WHERE kind = 'folder' AND parent_id IS NULL"
)

SHARED_FOLDER_PATHS = _descendant_files_sql(
    f"SELECT DISTINCT record ->> '$.id' AS item_id FROM ({_SHARE_RECORDS}) WHERE {_DOWNLOAD_URL} IS NULL"
)

LINK_MANIFEST = f"""
SELECT source_url, record ->> '$.id' AS item_id, record ->> '$.name' AS file_name, {_DOWNLOAD_URL} AS download_url,
    record ->> '$.lastModifiedDateTime' AS last_modified, record ->> '$.lastModifiedBy.user.email' AS modified_by_email,
    regexp_replace(file_name, '[.][^.]*$', '') || '_' || replace(last_modified, ':', '')
        || regexp_extract(file_name, '[.][^.]*$') AS stamped_name
FROM (SELECT DISTINCT source_url FROM mail_attachments) JOIN ({_SHARE_RECORDS}) ON share_token = {_TOKEN}
WHERE download_url IS NOT NULL"""

RESOLVED_LINKS = f"""
WITH links AS (
    SELECT attachment_id, source_url, starts_with(source_url, 'https://drive.example.com/') AS is_direct,
        IF(is_direct, NULL, {_TOKEN}) AS share_token
    FROM mail_attachments WHERE source_url IS NOT NULL),
asked AS (
    SELECT links.*, IF(is_direct, {_url_parameter("id")}, record ->> '$.id') AS wanted, {_url_parameter("cid")} AS cid
    FROM links LEFT JOIN ({_SHARE_RECORDS}) USING (share_token)),
items AS (
    SELECT record ->> '$.id' AS item_id, record ->> '$.parentReference.driveId' AS drive_id,
        record ->> '$.name' AS item_name, {_DOWNLOAD_URL} IS NOT NULL AS is_file {_ITEM_RECORDS})
SELECT attachment_id, IF(is_direct, 'direct', 'shared') AS link_kind, share_token, items.*
FROM asked LEFT JOIN items ON item_id = wanted AND (NOT is_direct OR drive_id = cid)"""

MAILED_LINK_CATALOG = f"""
WITH RECURSIVE items AS MATERIALIZED ({ITEMS}),
inboxes AS (
    FROM mail_folders WHERE parent_id IS NULL AND display_name = 'Inbox'
    UNION SELECT child.* FROM mail_folders AS child JOIN inboxes ON child.parent_id = inboxes.folder_id),
links AS (
    SELECT DISTINCT attachment_id, item_id, mailbox, message_id, has_attachments, subject, body.content AS body_content
    FROM inboxes JOIN mail_messages USING (folder_id) JOIN mail_attachments USING (message_id)
        JOIN ({RESOLVED_LINKS}) USING (attachment_id)
    WHERE total_item_count IS DISTINCT FROM 0
        AND strftime(try_strptime(received_time, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = received_time),
reached AS (
    SELECT attachment_id, items.item_id AS file_id, kind FROM links JOIN items ON listed_id = links.item_id
    UNION SELECT attachment_id, item_id, items.kind FROM reached JOIN items ON parent_id = file_id
    WHERE reached.kind = 'folder')
SELECT attachment_id, file_id, links.* EXCLUDE (attachment_id, item_id), record ->> '$.name' AS file_name,
    record ->> '$.createdDateTime' AS created, record ->> '$.createdBy.user.displayName' AS created_by,
    (record ->> '$.size')::BIGINT AS size
FROM reached JOIN links USING (attachment_id) LEFT JOIN ({_ITEM_RECORDS}) ON file_id = (record ->> '$.id')
WHERE kind = 'file'"""

FETCH_OUTCOMES = """
WITH RECURSIVE answers AS (
    SELECT *, IF(status IN (301, 302, 303, 307, 308), location, NULL) AS leads_to FROM web_responses
    WHERE status NOT IN (408, 429, 500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1),
visited AS (
    SELECT url AS asked, url FROM answers
    UNION SELECT asked, leads_to FROM visited JOIN answers USING (url) WHERE leads_to IS NOT NULL),
ends AS (SELECT asked, status, body FROM visited LEFT JOIN answers USING (url) WHERE leads_to IS NULL),
judged AS (
    SELECT url, body, CASE WHEN asked IS NULL THEN 'redirect loop' WHEN status IS NULL THEN 'no answer'
        WHEN status <> 200 THEN 'bad status'
        WHEN regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN NULL
        ELSE 'bad body' END AS error
    FROM (SELECT url FROM answers) LEFT JOIN ends ON asked = url)
SELECT url, octet_length(content) AS byte_count, sha256(content) AS content_sha256, error
FROM (SELECT *, from_base64(IF(error IS NULL, body, NULL)) AS content FROM judged)"""

FETCHED_FILES = f"SELECT url, byte_count, content_sha256 FROM ({FETCH_OUTCOMES}) WHERE error IS NULL"

_EARLIER_INVENTORY = FILE_INVENTORY.replace(
    "drive_responses", "(FROM drive_responses WHERE fetched_at < '2025-01-26')"
)

MIRROR_ACTIONS = f"""
WITH web AS MATERIALIZED ({FETCHED_FILES}),
before AS (FROM ({_EARLIER_INVENTORY}) LEFT JOIN web ON url = download_url),
after AS (FROM ({FILE_INVENTORY}) LEFT JOIN web ON url = download_url),
judged AS (
    SELECT item_id, CASE WHEN after.item_id IS NULL THEN 'removed'
        WHEN before.url IS NOT NULL AND before.last_modified IS NOT DISTINCT FROM after.last_modified THEN 'kept'
        WHEN after.url IS NULL THEN 'failed' WHEN before.url IS NULL THEN 'added' ELSE 'replaced' END AS action,
        CASE WHEN action IN ('kept', 'failed') THEN before.url ELSE after.url END AS url
    FROM before FULL JOIN after USING (item_id))
SELECT item_id, action, byte_count, content_sha256 FROM judged LEFT JOIN web USING (url)"""
