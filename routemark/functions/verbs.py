"""Map audit verbs to HTTP methods."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import try_element_at

from routemark.functions.columns import collection_literal

# Maps each audit verb to its catalog method. Unlisted verbs have no method.
VERB_METHODS = {
    "get": "get",
    "list": "get",
    "proxy": "get",
    "patch": "patch",
    "update": "put",
    "create": "post",
    "delete": "delete",
    "deletecollection": "delete",
    "watch": "watch",
    "watchlist": "watch",
}


def verb_to_method(
    verb: Column, verb_methods: Mapping[str, str] = VERB_METHODS
) -> Column:
    """Return the verb's method, or null for an unknown verb. Verbs are not trimmed or case-folded."""
    return try_element_at(
        collection_literal(dict(verb_methods), "map<string, string>"), verb
    )
