-- uses: lineage_edges
SELECT * FROM lineage_edges WHERE source <> '?' AND target <> '?'
