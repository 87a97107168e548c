-- uses: chargers_atomic
FROM chargers_atomic
