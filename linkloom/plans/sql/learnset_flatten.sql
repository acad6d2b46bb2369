SELECT id, move_position, detail_position, move, version_group, method, detail.level_learned_at AS level FROM details
