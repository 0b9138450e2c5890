-- The accounts that are tied together by chains of shared phones.
WITH RECURSIVE uses AS (
    SELECT DISTINCT advertiser_id,
           nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '[0-9]{9}$'), '') AS contact
    FROM (FROM property_adverts UNION ALL BY NAME FROM used_adverts)
    WHERE advertiser_id IS NOT NULL
), reached AS (
    SELECT advertiser_id, advertiser_id AS origin FROM uses
    UNION
    SELECT other.advertiser_id, origin
    FROM reached JOIN uses own USING (advertiser_id) JOIN uses other USING (contact)
    WHERE origin < other.advertiser_id
), members AS (
    SELECT advertiser_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT advertiser_id) AS group_advertisers, count(DISTINCT contact) AS group_contacts
    FROM members JOIN uses USING (advertiser_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
