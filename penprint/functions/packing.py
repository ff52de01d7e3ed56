"""Serialize Arrow tables to single binary values so Spark can move them without per-row conversion."""

import pyarrow as pa


def serialize_table(table: pa.RecordBatch | pa.Table) -> bytes:
    """Serialize a table or record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes | pa.Buffer) -> pa.Table:
    """Deserialize an Arrow IPC stream written by `serialize_table`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
