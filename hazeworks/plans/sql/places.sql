-- The usable places with the state that their address names.
SELECT place_id, latitude, longitude,
       coalesce(nullif(parsed->>'state', ''), nullif(parsed->>'union_territory', ''),
                nullif(parsed->>'state_district', ''), nullif(parsed->>'region', '')) AS place_state
FROM (SELECT *, ${json_object address} AS parsed FROM gazetteer WHERE ${on_globe gazetteer})
