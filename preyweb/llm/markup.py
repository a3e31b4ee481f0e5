"""HTML and URL parsing helpers. The regex patterns behave the same in Java and Python."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Elements that delimit a block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul
    """.split())

# Matches the rest of a tag after its name. Quoted attribute values may contain angle brackets.
TAG_REST = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""

# Matches comments, declarations, and elements whose content is neither markup nor visible text.
# If unclosed, they extend to the end of the page, as in a browser.
HIDDEN_CONTENT = (
    r"<(?:!--.*?(?:-->|$)|[!?][^<>]*+>"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|$))"
)

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST, 1)), lit(""))
