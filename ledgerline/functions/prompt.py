"""The tagging request sent to the language model for one product description."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: System message of the tagging request.
SYSTEM_MESSAGE = "You sort the catalog of a wholesale distributor into browsable categories."

#: Request wording before and after the description, which is inserted once, verbatim.
PROMPT_HEAD = "Catalog entry:\n"
PROMPT_TAIL = (
    "\n\nWhich short category labels should shoppers find this item under? Cover its theme, its notable properties "
    "and what it is used for. Answer with one line of comma-separated labels and nothing else."
)


def render_prompt(description: Column | str) -> Column:
    """The request text for ``description``; null stays null (no request is made)."""
    d = F.col(description) if isinstance(description, str) else description
    return F.concat(F.lit(PROMPT_HEAD), d, F.lit(PROMPT_TAIL))


def prompt_text(description: str) -> str:
    return PROMPT_HEAD + description + PROMPT_TAIL


def description_of(prompt: str) -> str:
    """Recover the description from a request built by :func:`prompt_text`."""
    body = prompt[len(PROMPT_HEAD):] if prompt.startswith(PROMPT_HEAD) else prompt
    return body[: -len(PROMPT_TAIL)] if body.endswith(PROMPT_TAIL) else body
