"""Column functions for untrusted file contents and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column

_MAX_NAME_BYTES = 255
# Even at four bytes per character, this leaves room for the digest within the usual file name length limit.
_MAX_SANITIZED_NAME_LENGTH = 50
# Files are sharded across 16 ** FOLDER_DIGITS directories, because file systems limit the entries per directory.
FOLDER_DIGITS = 2


def decode_base64(text: Column | str) -> Column:
    """Decode standard, padded base64 to binary. Any other input returns null.

    Spark's decoder also accepts whitespace and missing padding. Both are detected with a length check, which is much
    cheaper than a regex.
    """
    text = column(text)
    padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    decoded_length = F.length(F.try_to_binary(text, F.lit("base64")))
    return F.when(
        decoded_length + padding == F.octet_length(text) * 0.75, F.unbase64(text)
    )


def file_extension_of(name: Column | str) -> Column:
    """Return the file extension, starting at the last dot, or an empty string if there is none."""
    return F.regexp_extract(column(name), r"\.[^.]*+\z", 0)


def stem(name: Column | str) -> Column:
    """Return the file name without its extension."""
    return F.regexp_replace(column(name), r"\.[^.]*+\z", "")


def with_suffix(name: Column | str, suffix: Column, separator: str = "_") -> Column:
    """Insert a suffix before the extension."""
    return F.concat(
        stem(name), F.lit(separator), suffix.cast("string"), file_extension_of(name)
    )


def stamped_name(name: Column | str, modified_at: Column | str) -> Column:
    """Insert a modification timestamp string, with colons removed, before the extension."""
    return with_suffix(name, F.translate(column(modified_at), ":", ""))


def safe_name(name: Column | str, fallback: str = "attachment") -> Column:
    """Prevent path traversal by replacing separators with ``_``. Null, empty, ``.`` and ``..`` become ``fallback``."""
    name = column(name)
    return F.when(~name.isin("", ".", ".."), F.translate(name, "/\\", "__")).otherwise(
        fallback
    )


def filename_from_title(
    title: Column | str, file_extension: str, max_length: int = 100
) -> Column:
    """Slugify a title into a file name, replacing each run of characters outside ``[A-Za-z0-9]`` with one ``_``."""
    slug = F.regexp_replace(column(title), "[^A-Za-z0-9]+", "_")
    return F.concat(F.substring(slug, 1, max_length), F.lit(file_extension))


def hash_prefixed_path(
    name: Column | str, folder_digits: int = FOLDER_DIGITS
) -> Column:
    """Prefix a unique file name with a shard directory named after the leading hex digits of its SHA-256."""
    return F.concat(
        F.sha2(column(name), 256).substr(1, folder_digits), F.lit("/"), column(name)
    )


def storage_path(
    file_id: Column | str, name: Column | str, folder_digits: int = FOLDER_DIGITS
) -> Column:
    """Build a relative path that is unique to ``file_id`` and ends with the sanitized file name.

    The path requires no shuffle and is stable as other files are added or removed. Files are sharded across
    ``16 ** folder_digits`` directories.
    """
    digest = F.sha2(column(file_id).cast("string"), 256)
    return F.concat(
        digest.substr(1, folder_digits),
        F.lit("/"),
        digest.substr(1, 32),
        F.lit("_"),
        _sanitize_name(name),
    )


def id_folder_path(
    file_id: Column | str, name: Column | str, folder_digits: int = FOLDER_DIGITS
) -> Column:
    """Build a path like ``storage_path``, but with one directory per ID so that valid file names are preserved."""
    digest = F.sha2(column(file_id).cast("string"), 256)
    name = column(name)
    is_valid = (
        (safe_name(name) == name)
        & ~name.contains("\0")
        & (F.octet_length(name) <= _MAX_NAME_BYTES)
    )
    file_name = F.when(is_valid, name).otherwise(_sanitize_name(name))
    return F.concat_ws(
        "/", digest.substr(1, folder_digits), digest.substr(1, 32), file_name
    )


def _sanitize_name(name: Column | str) -> Column:
    return F.right(
        F.regexp_replace(safe_name(name), r"[^\p{L}\p{N}._-]", "_"),
        F.lit(_MAX_SANITIZED_NAME_LENGTH),
    )
