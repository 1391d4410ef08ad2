"""Redrive quarantined messages once the missing cipher keys are available.

Commits cannot span tables, so each run performs three steps under a single batch ID:

1. Stage the messages that can now be decrypted in the ``moves`` table, still encrypted.
2. Decrypt them and append them to the landing table. This is the commit point of the move.
3. Delete them from the quarantine table.

If a previous run stopped after step 2, the next run first completes its step 3, which needs no key. Batches
that were only staged are discarded. As a result, no message is lost or duplicated, even if it has no ID,
the next run uses different keys, or a stream has appended to both tables in the meantime.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.crypto import PER_MESSAGE
from tidewire.operators.encryption import check_cipher, decrypt_payloads
from tidewire.operators.recovery import (
    decrypt_by_key_id,
    recoverable_messages,
    usable_keys,
)
from tidewire.sinks.messages import MessageTable
from tidewire.sinks.table import BatchId, TableSpec, Table

_Transform = Callable[[DataFrame], DataFrame]


class Redrive:
    """Moves messages from a quarantine table to their landing table without re-reading the feed.

    Supports the tables of ``Subscriber``, ``SealedReceiver`` and ``SubscriptionRunner``. Run only one
    redrive per quarantine table at a time. Between steps 2 and 3, readers see a message in both tables.
    """

    def __init__(self, quarantine: Table, landing_table: Table):
        self.quarantine = quarantine
        self.landed = landing_table
        staging_spec = TableSpec(
            f"{quarantine.layout.schema}, key_id bigint", optional=("key_id",)
        )
        self._moves = Table(quarantine.spark, f"{quarantine.path}/moves", staging_spec)
        self._writer = f"redrive of {quarantine.path}"

    def with_definition_keys(self, keys: DataFrame) -> int:
        """Redrive each message by trying the ``(config_id, key_id, cipher_key)`` rows for its definition.

        Returns the number of messages moved. If the landing table has a ``key_id``, it gets the highest that worked.
        """
        keys = usable_keys(keys)
        return self._move(
            partial(recoverable_messages, keys=keys),
            partial(decrypt_by_key_id, keys=keys),
        )

    def with_key(self, cipher_key: str, cipher: str = PER_MESSAGE) -> int:
        """Try one key on all messages and return the number moved. Defaults to the previously tried cipher mode."""
        check_cipher(cipher)

        def decrypt(df: DataFrame) -> DataFrame:
            encrypted_df = df.dropna(subset="ciphertext").withColumn(
                "payload", F.col("ciphertext")
            )
            return decrypt_payloads(encrypted_df, cipher_key, cipher, mode="drop")

        return self._move(
            lambda df: decrypt(df.withColumn("row", F.struct("*"))).select("row.*"),
            decrypt,
        )

    def _move(self, select_recoverable: _Transform, decrypt: _Transform) -> int:
        self._settle()
        batch_id = BatchId(
            self._writer, 1 + max(map(self._mark, (self._moves, self.landed)))
        )
        self._moves.replace(select_recoverable(self.quarantine.read()), batch_id)
        staged_df = self._moves.read()
        if n_moved := staged_df.count():
            if isinstance(self.landed, MessageTable):
                self.landed.add(decrypt(staged_df), batch_id, origin="redrive")
            else:
                self.landed.append(
                    decrypt(staged_df).withColumn("event_date", time.event_date()),
                    batch_id,
                )
            self._settle()
        return n_moved

    def _settle(self) -> None:
        batch_id = BatchId(self._writer, self._mark(self._moves))
        if self.landed.manifest().has_applied(batch_id):
            self.quarantine.remove(self._moves.read(), batch_id)

    def _mark(self, table: Table) -> int:
        return table.manifest().marks.get(self._writer, 0)
