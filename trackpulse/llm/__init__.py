"""Text preprocessing for language model training: filtering, deduplication, packing and archives.

The rest of the library does not depend on this package.
"""

from trackpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)
