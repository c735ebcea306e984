"""Configuration for the built-in corpus queries and pipeline stages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.llm.mixing import Recipe

N_SHARDS = 40

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Documents have a source but no domain. Unlisted sources default to general web text.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
DEFAULT_DOMAIN = "web"

MIXTURE_CONFIG = Recipe(
    weights={
        "domain": {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    },
    share_of_corpus=0.8,
    max_epochs=2,
)


def get_source_domain(source: Column) -> Column:
    """Map a source to its domain, falling back to `DEFAULT_DOMAIN`."""
    cases = (
        F.when(source.isin(*sources), domain) for domain, sources in DOMAINS.items()
    )
    return F.coalesce(*cases, F.lit(DEFAULT_DOMAIN))
