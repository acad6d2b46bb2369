SELECT
    steps.*, a.id AS pre_id, a.is_default AS pre_is_default, a.height AS pre_height,
    b.id AS evolve_id, b.is_default AS evolve_is_default, b.height AS evolve_height
FROM steps LEFT JOIN entities a ON a.name = pre_evo LEFT JOIN entities b ON b.name = evolve
