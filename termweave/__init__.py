"""termweave: reconcile a multilingual terminology dictionary with an external registry on Spark.

The dictionary holds concepts and their entries (terms, definitions and abbreviations in many
languages) plus three small dimensions (languages, organizations, concept types).  The registry
publishes a full dump (one row per term) and a feed of newly issued registry IDs.  The jobs in
:mod:`termweave.plans` keep the dictionary in step with both, and the reports describe its state.
"""

from termweave.session import RUN_TS, RUN_DATE, build_session

__all__ = ["RUN_TS", "RUN_DATE", "build_session"]
