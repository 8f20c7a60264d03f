"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding.

Document operators read only the ``doc_id`` and ``text`` columns, so additional columns may have
any name. Null text is treated as an empty string. Nothing else in the library imports this
package.
"""
