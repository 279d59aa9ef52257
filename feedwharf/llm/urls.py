"""Column expressions for parsing URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwharf.functions.columns import ColumnOrName, ascii_lower

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def host_name(host: ColumnOrName) -> Column:
    """Strip any user info, port and trailing dot from a host."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")


def registered_domain(hostname: Column, suffixes: Sequence[str] = ()) -> Column:
    """Extract the registered domain (public suffix plus one label). IP addresses and single labels are unchanged.

    The suffix is one of ``suffixes``, one of ``REGISTRY_LABELS`` followed by a country code, or else the last label.
    """
    suffix_pattern = "|".join(
        [
            *map(re.escape, suffixes),
            rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}",
            r"[^.0-9][^.]*",
        ]
    )
    domain = F.regexp_extract(hostname, rf"(?<![^.])[^.]+\.(?:{suffix_pattern})\z", 0)
    return F.coalesce(F.nullif(domain, F.lit("")), hostname)


def public_suffix(domain: ColumnOrName) -> Column:
    """Return a registered domain without its first label. Empty for an IP address or a single label."""
    return F.regexp_extract(domain, r"(?s)^(?![0-9.]*\z)[^.]*\.(.*)", 1)
