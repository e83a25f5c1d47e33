"""Expected results of the mail queries, as DuckDB SQL."""

VALID_BASE64 = "regexp_full_match(content_bytes, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')"
CONTENT_DIGEST = """octet_length(try(from_base64(content_bytes))) AS byte_count,
    sha256(try(from_base64(content_bytes))) AS content_sha256"""
DELIVERY_REPORT = (
    "contains(lower(subject), 'delivery') AND contains(lower(subject), 'report')"
)

DEDUPLICATED_MESSAGES = r"""
SELECT DISTINCT *, sender.email_address.address AS sender_address,
    IF(regexp_full_match(received_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
        try_strptime(received_time, '%Y-%m-%dT%H:%M:%SZ'), NULL) AS received_at
FROM mail_messages"""


def _folder_tree_sql(root_condition: str) -> str:
    return f"""
    WITH RECURSIVE walk AS (
        SELECT *, folder_id AS root_id, 0 AS depth FROM mail_folders WHERE {root_condition}
        UNION ALL
        SELECT child.*, root_id, depth + 1 FROM walk JOIN mail_folders AS child ON child.parent_id = walk.folder_id)
    FROM walk"""


_INBOX_MESSAGES = f"""
SELECT messages.*, mailbox
FROM ({DEDUPLICATED_MESSAGES}) AS messages JOIN ({_folder_tree_sql("parent_id IS NULL AND display_name = 'Inbox'")}) USING (folder_id)
WHERE total_item_count IS DISTINCT FROM 0"""

NON_EMPTY_FOLDERS = f"""
SELECT folder_id, mailbox, root_id, display_name, depth, total_item_count
FROM ({_folder_tree_sql("parent_id IS NULL")}) WHERE total_item_count IS DISTINCT FROM 0"""

LATEST_DELIVERY_REPORTS = f"""
SELECT mailbox, row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, message_id)::INT AS position,
    message_id, folder_id, received_at, sender_address, subject
FROM ({_INBOX_MESSAGES})
WHERE has_attachments AND contains(lower(sender_address), 'reports@') AND {DELIVERY_REPORT}
    AND contains(lower(body.content), 'attached') AND received_at BETWEEN '2024-12-01' AND '2025-01-20'
QUALIFY position <= 20"""

LATEST_BUDGET_MAIL = f"""
SELECT mailbox, message_id FROM ({_INBOX_MESSAGES})
WHERE has_attachments AND contains(lower(subject), 'budget overview') AND received_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, message_id) = 1"""

SAVED_PATH = r"""sha256(attachment_id)[:2] || '/' || sha256(attachment_id)[:32] || '_' || right(regexp_replace(
    IF(coalesce(file_name, '') IN ('', '.', '..'), 'attachment', file_name), '[^\pL\pN._-]', '_', 'g'), 50)"""

SAVED_REPORT_FILES = f"""
SELECT attachment_id, message_id, mailbox, file_name, {SAVED_PATH} AS saved_path, {CONTENT_DIGEST}
FROM ({_INBOX_MESSAGES}) JOIN mail_attachments USING (message_id)
WHERE has_attachments AND contains(lower(sender_address), 'reports@') AND received_at >= '2024-11-01'
    AND contains(file_name, '.csv') AND {VALID_BASE64}"""

MESSAGES_AFTER_ARCHIVING = f"""
WITH moves AS (
    SELECT message_id, min(archives.folder_id) AS target
    FROM ({_INBOX_MESSAGES}) JOIN mail_folders AS archives USING (mailbox)
    WHERE {DELIVERY_REPORT} AND received_at <= '2025-01-01' AND parent_id IS NULL AND display_name = 'Archive'
    GROUP BY ALL)
SELECT message_id, coalesce(target, old.folder_id) AS folder_id, old.folder_id AS previous_folder_id,
    coalesce(target <> old.folder_id, false) AS moved, received_time, subject
FROM ({DEDUPLICATED_MESSAGES}) AS old LEFT JOIN moves USING (message_id)"""

OLD_NEWSLETTERS = f"""
SELECT message_id, mailbox, folder_id, received_at, sender_address, subject FROM ({_INBOX_MESSAGES})
WHERE contains(lower(sender_address), 'newsletter@') AND contains(lower(body.content), 'unsubscribe')
    AND received_at <= '2025-01-20'"""

FOLDER_AUDIT = f"""
WITH rooted AS ({_folder_tree_sql("parent_id IS NULL")}),
orphaned AS ({_folder_tree_sql("parent_id NOT IN (SELECT folder_id FROM mail_folders)")}),
counts AS (SELECT folder_id, count(DISTINCT message_id) AS n FROM mail_messages GROUP BY ALL),
subtrees AS (
    SELECT root_id AS folder_id, coalesce(sum(n), 0)::BIGINT AS subtree_messages
    FROM ({_folder_tree_sql("folder_id IN (SELECT folder_id FROM rooted)")}) LEFT JOIN counts USING (folder_id) GROUP BY root_id)
SELECT folder_id, mailbox,
    CASE WHEN folder_id IN (SELECT folder_id FROM rooted) THEN 'rooted'
        WHEN folder_id IN (SELECT folder_id FROM orphaned) THEN 'orphaned' ELSE 'cyclic' END AS status,
    coalesce(n, 0) AS message_count, total_item_count IS DISTINCT FROM coalesce(n, 0) AS count_is_stale,
    subtree_messages
FROM mail_folders LEFT JOIN counts USING (folder_id) LEFT JOIN subtrees USING (folder_id)"""

MESSAGE_PAGES = f"""
SELECT *, page_number < max(page_number) OVER (PARTITION BY folder_id) AS has_next_page FROM (
    SELECT message_id, folder_id, received_at,
        row_number() OVER (PARTITION BY folder_id ORDER BY received_at DESC NULLS LAST, message_id) AS position,
        (position + 99) // 100 AS page_number
    FROM ({DEDUPLICATED_MESSAGES}))"""

UNIQUE_FILE_NAMES = r"""
WITH named AS (
    SELECT attachment_id,
        IF(coalesce(file_name, '') IN ('', '.', '..'), 'attachment', translate(file_name, '/\', '__')) AS safe_name,
        row_number() OVER (PARTITION BY safe_name ORDER BY attachment_id) - 1 AS copy_number
    FROM mail_attachments WHERE content_bytes IS NOT NULL),
tried AS (
    SELECT safe_name, regexp_extract(safe_name, '[.][^.]*$') AS extension, unnest(range(1, total + 1)) AS k
    FROM (SELECT *, count(*) OVER () AS total FROM named) WHERE copy_number = 1),
free AS (
    SELECT safe_name, candidate, row_number() OVER (PARTITION BY safe_name ORDER BY k) AS copy_number
    FROM (SELECT *, left(safe_name, length(safe_name) - length(extension)) || '_' || k || extension AS candidate
        FROM tried)
    WHERE candidate NOT IN (SELECT safe_name FROM named))
SELECT attachment_id, safe_name, copy_number, coalesce(candidate, safe_name) AS saved_name
FROM named LEFT JOIN free USING (safe_name, copy_number)"""

FLAT_MESSAGES = """
SELECT message_id, folder_id, received_time, has_attachments, subject,
    sender.email_address.name AS sender_email_address_name,
    sender.email_address.address AS sender_email_address_address,
    body.content_type AS body_content_type, body.content AS body_content,
    to_json(to_recipients)::VARCHAR AS to_recipients
FROM mail_messages"""

ARCHIVED_BUDGET_MAIL = f"""
WITH newest AS (
    FROM ({_INBOX_MESSAGES}) WHERE contains(lower(subject), 'budget') AND received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, message_id) <= 3)
SELECT message_id, mailbox, newest.folder_id AS previous_folder_id, min(archives.folder_id) AS folder_id
FROM newest JOIN mail_folders AS archives USING (mailbox)
WHERE parent_id IS NULL AND display_name = 'Archive' GROUP BY ALL"""

MESSAGES_WITHOUT_EMPTY_REPORTS = f"""
SELECT message_id, folder_id, received_time, subject FROM mail_messages WHERE message_id NOT IN (
    SELECT message_id FROM ({DEDUPLICATED_MESSAGES}) JOIN ({NON_EMPTY_FOLDERS}) USING (folder_id)
    WHERE NOT has_attachments AND {DELIVERY_REPORT} AND received_at IS NOT NULL)"""

LATEST_BUDGET_FILES = f"""
SELECT attachment_id, message_id, mailbox, file_name, {CONTENT_DIGEST}
FROM ({LATEST_BUDGET_MAIL}) JOIN mail_attachments USING (message_id)
WHERE contains(file_name, 'budget') AND contains(file_name, '.xlsx')"""
