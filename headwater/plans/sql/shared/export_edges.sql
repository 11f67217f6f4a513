SELECT DISTINCT tgt, src FROM edge_export WHERE tgt <> '' AND src <> '' AND tgt <> src
